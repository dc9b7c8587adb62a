-- Lost deals by reason, ranked by the value forfeited.
-- uses: wide_fact
SELECT
    *,
    lost_count / sum(lost_count) OVER segment AS lost_share,
    rank() OVER (segment ORDER BY lost_value DESC)::INTEGER AS reason_rank
FROM (
    SELECT
        sales_channel, location_count_segment,
        nullif(trim({{fold_case}}, ' '), '') AS lost_reason,
        count(*) AS lost_count,
        coalesce(sum(annual_account_value), 0) AS lost_value,
        sum(total_cac) AS sunk_cac
    FROM (SELECT *, lost_reason_c AS raw FROM wide_fact WHERE stage_name = 'Closed Lost')
    GROUP BY ALL
)
WINDOW segment AS (PARTITION BY sales_channel, location_count_segment)
