-- Totals per account, with the value of each won deal counted once.
-- uses: wide_fact
SELECT
    account_id,
    count(*) AS fact_rows,
    count(DISTINCT lead_id) AS lead_count,
    count(DISTINCT opportunity_id) AS opportunity_count,
    count(DISTINCT opportunity_id) FILTER (won) AS won_opportunities,
    sum(won_value) FILTER (place = 1) AS account_value,
    sum(f.total_cac) AS total_cac,
    min(sourced_month) AS first_sourced_month,
    min(close_date) FILTER (won) AS first_won_date,
    if(count(DISTINCT sales_channel) = 2, 'Both', min(sales_channel)) AS channel_mix
FROM (
    SELECT
        *,
        row_number() OVER (PARTITION BY account_id, opportunity_id ORDER BY won_value DESC) AS place
    FROM wide_fact
    WHERE account_id IS NOT NULL
) f
GROUP BY account_id
