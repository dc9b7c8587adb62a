-- The columns of the stored fact.
-- uses: wide_fact
SELECT
    lead_id, sales_channel, marketplaces_used_json, online_ordering_used_json, cuisine_types_json,
    marketplaces_count, marketplaces_segment, online_ordering_count, online_ordering_segment,
    cuisine_types_count, location_count, location_count_segment, connected_with_decision_maker,
    status, converted_opportunity_id, opportunity_id, stage_name, lost_reason_c,
    closed_lost_notes_c, business_issue_c, how_did_you_hear_about_us_c, account_id, created_ts,
    close_date, form_submission_date, outbound_activity_ts, sourced_month, sales_call_count,
    sales_text_count, sales_email_count, activity_score, predicted_sales_amount,
    annual_account_value, advertising_cac, inbound_salary_cac, outbound_salary_cac, total_cac
FROM wide_fact
