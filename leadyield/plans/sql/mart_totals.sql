-- The totals of the fact per channel and month, and the bridge rows of its leads.
-- uses: wide_fact, bridge_rows
SELECT
    sales_channel,
    sourced_month,
    count(*) AS fact_rows,
    count(*) FILTER (status = 'Converted') AS converted_count,
    count(*) FILTER (won) AS won_count,
    sum(won_value) AS total_ltv,
    sum(total_cac) AS total_cac,
    coalesce(sum(items) FILTER (copy_no = 1), 0)::BIGINT AS bridge_rows
FROM (
    SELECT *, row_number() OVER (PARTITION BY sales_channel, sourced_month, lead_id) AS copy_no
    FROM wide_fact
)
LEFT JOIN (SELECT lead_id, count(*) AS items FROM bridge_rows GROUP BY ALL) USING (lead_id)
GROUP BY ALL
