-- Inbound outcomes by the delay of the first response.
-- uses: wide_fact
SELECT
    sourced_month,
    CASE
        WHEN delay >= 8 THEN '8+'
        WHEN delay >= 4 THEN '4-7'
        WHEN delay >= 2 THEN '2-3'
        WHEN delay >= 0 THEN delay::VARCHAR
        WHEN delay < 0 THEN 'before_form'
        ELSE 'never'
    END AS delay_band,
    count(*) AS lead_count,
    count(*) FILTER (connected_with_decision_maker) AS connected_count,
    count(*) FILTER (status = 'Converted') AS converted_count,
    count(*) FILTER (won) AS won_count,
    100 * avg(won::INTEGER) AS lead_won_rate
FROM (
    SELECT *, least(first_sales_call_ts, first_text_sent_ts)::DATE - form_submission_date AS delay
    FROM wide_fact
    WHERE sales_channel = 'Inbound'
)
GROUP BY ALL
