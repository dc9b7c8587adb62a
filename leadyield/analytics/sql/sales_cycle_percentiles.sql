-- Percentiles of the sales cycle, picked from each group's sorted list of cycles.
-- uses: wide_fact
SELECT
    sales_channel, location_count_segment, stage_name, deal_count, excluded_count, mean_days,
    cycles[(deal_count * 50 + 99) // 100] AS p50_days,
    cycles[(deal_count * 90 + 99) // 100] AS p90_days,
    cycles[(deal_count * 99 + 99) // 100] AS p99_days
FROM (
    SELECT
        sales_channel, location_count_segment, stage_name,
        count(cycle_days) AS deal_count,
        count(*) - count(cycle_days) AS excluded_count,
        avg(cycle_days) AS mean_days,
        list(cycle_days::INTEGER ORDER BY cycle_days NULLS LAST) AS cycles
    FROM (
        SELECT *, if(close_date >= sourced_date, close_date - sourced_date, NULL) AS cycle_days
        FROM wide_fact
        WHERE stage_name IN ('Closed Won', 'Closed Lost')
    )
    GROUP BY ALL
)
