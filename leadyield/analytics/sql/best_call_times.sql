-- The connection rate, and its Wilson lower bound, by the weekday and hour of the first call.
-- uses: described_leads
SELECT
    * EXCLUDE (p, z),
    100 * p AS connected_rate,
    100 * (
        p + z * z / (2 * called_count)
        - z * sqrt((p * (1 - p) + z * z / (4 * called_count)) / called_count)
    ) / (1 + z * z / called_count) AS assured_rate
FROM (
    SELECT
        sales_channel,
        isodow(first_sales_call_ts)::INTEGER AS call_weekday,
        hour(first_sales_call_ts)::INTEGER AS call_hour,
        count(*) AS called_count,
        count(*) FILTER (connected_with_decision_maker) AS connected_count,
        connected_count / called_count AS p,
        1.96::DOUBLE AS z
    FROM described_leads
    WHERE first_sales_call_ts IS NOT NULL
    GROUP BY 1, 2, 3
)
