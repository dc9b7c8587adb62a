-- The rows in which a later event falls on an earlier day.
-- uses: stage_leads, stage_opportunities
SELECT rule_name, record_id, (earlier::DATE - later::DATE)::INTEGER AS days_early
FROM (
    SELECT 'call_before_form', lead_id, first_sales_call_ts, form_submission_date FROM stage_leads
    UNION ALL
    SELECT 'last_call_before_first', lead_id, last_sales_call_ts, first_sales_call_ts
    FROM stage_leads
    UNION ALL
    SELECT 'last_activity_before_call', lead_id, last_sales_activity_ts, last_sales_call_ts
    FROM stage_leads
    UNION ALL
    SELECT 'last_activity_before_email', lead_id, last_sales_activity_ts, last_sales_email_ts
    FROM stage_leads
    UNION ALL
    SELECT 'closed_before_created', opportunity_id, close_date, created_ts FROM stage_opportunities
    UNION ALL
    SELECT 'closed_before_demo_set', opportunity_id, close_date, demo_set_date
    FROM stage_opportunities
) t (rule_name, record_id, later, earlier)
WHERE days_early > 0
