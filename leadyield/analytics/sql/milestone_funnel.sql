-- The rows that reach or skip to each step, from each row's list of conditions.
-- uses: wide_fact
SELECT
    *,
    100 * reached_count / nullif(
        lag(reached_count) OVER (PARTITION BY sales_channel, sourced_month ORDER BY step_no), 0
    ) AS step_rate
FROM (
    SELECT
        sales_channel, sourced_month, step::INTEGER AS step_no,
        ['sourced', 'contacted', 'meeting', 'opportunity', 'demo', 'won'][step] AS step_name,
        count(*) FILTER (list_bool_and(met[1:step])) AS reached_count,
        count(*) FILTER (met[step] AND NOT list_bool_and(met[1:step])) AS skipped_count
    FROM
        (
            SELECT
                sales_channel, sourced_month,
                [
                    true,
                    first_sales_call_ts IS NOT NULL OR first_text_sent_ts IS NOT NULL,
                    first_meeting_booked_ts IS NOT NULL,
                    opportunity_id IS NOT NULL,
                    demo_ts IS NOT NULL,
                    won
                ] AS met
            FROM wide_fact
            WHERE sourced_month IS NOT NULL
        ),
        range(1, 7) s (step)
    GROUP BY ALL
)
