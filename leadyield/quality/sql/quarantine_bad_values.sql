-- The raw texts that cannot be read as the date, month or money they should be.
SELECT table_name, column_name, raw AS raw_value, value_kind, count(*) AS row_count
FROM (
    SELECT 'leads', 'form_submission_date', form_submission_date, 'date' FROM leads
    UNION ALL
    SELECT 'leads', 'predicted_sales', predicted_sales, 'money' FROM leads
    UNION ALL
    SELECT 'opportunities', 'demo_set_date', demo_set_date, 'date' FROM opportunities
    UNION ALL
    SELECT 'opportunities', 'close_date', close_date, 'date' FROM opportunities
    UNION ALL
    SELECT 'expenses_advertising', 'month', month, 'month' FROM expenses_advertising
    UNION ALL
    SELECT 'expenses_advertising', 'advertising', advertising, 'money' FROM expenses_advertising
    UNION ALL
    SELECT
        'expenses_salary_and_commissions',
        unnest(['month', 'outbound_sales_team', 'inbound_sales_team']),
        unnest([month, outbound_sales_team, inbound_sales_team]),
        unnest(['month', 'money', 'money'])
    FROM expenses_salary_and_commissions
) t (table_name, column_name, raw, value_kind)
WHERE raw IS NOT NULL
    AND CASE value_kind
        WHEN 'date' THEN {{read_date}} IS NULL
        WHEN 'month' THEN {{read_month}} IS NULL
        ELSE {{read_money}} IS NULL
    END
GROUP BY ALL
