-- Salary shared among the leads that were being worked in each month.
-- uses: described_leads, monthly_spend
SELECT
    lead_id, sales_channel, sourced_date, work_month, days_worked, weight,
    coalesce(spend::DOUBLE * weight / sum(weight) OVER (PARTITION BY sales_channel, work_month), 0)
        AS salary_cac
FROM (
    SELECT
        *,
        (least(end_date, last_day(work_month)) - greatest(sourced_date, work_month) + 1)::INTEGER
            AS days_worked,
        activity_score::DOUBLE * days_worked / (end_date - sourced_date + 1) AS weight
    FROM (
        SELECT
            lead_id, sales_channel, sourced_date, activity_score,
            greatest(sourced_date, last_sales_activity_ts::DATE) AS end_date,
            unnest(generate_series(sourced_month, end_date, INTERVAL 1 MONTH))::DATE AS work_month
        FROM described_leads
        WHERE sourced_date IS NOT NULL AND activity_score > 0
    )
)
LEFT JOIN monthly_spend ON month = work_month AND cost_line = lower(sales_channel) || '_salary'
