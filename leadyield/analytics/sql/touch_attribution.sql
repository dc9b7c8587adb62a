-- Won value per kind of touch up to the closing day: by first touch, last touch and equal shares.
-- uses: wide_fact
WITH
    wins AS MATERIALIZED (
        SELECT *, row_number() OVER () AS win_no FROM wide_fact WHERE won AND reported
    ),
    touches AS (
        SELECT
            win_no,
            close_date,
            unnest(['form', 'call', 'call', 'text', 'meeting']) AS kind,
            unnest([
                form_submission_date::TIMESTAMP, first_sales_call_ts, last_sales_call_ts,
                first_text_sent_ts, first_meeting_booked_ts
            ]) AS touched_at
        FROM wins
    ),
    kinds AS (
        SELECT win_no, kind, min(touched_at) AS first_at, max(touched_at) AS last_at
        FROM touches
        WHERE touched_at IS NOT NULL AND (close_date IS NULL OR touched_at::DATE <= close_date)
        GROUP BY ALL
    ),
    placed AS (
        SELECT
            sales_channel,
            won_value,
            coalesce(kind, 'none') AS touch_kind,
            row_number() OVER (PARTITION BY win_no ORDER BY first_at, kind) = 1 AS is_first,
            row_number() OVER (PARTITION BY win_no ORDER BY last_at DESC, kind DESC) = 1 AS is_last,
            count(*) OVER (PARTITION BY win_no) AS kind_count
        FROM wins LEFT JOIN kinds USING (win_no)
    )
SELECT
    sales_channel,
    touch_kind,
    count(*) AS touched_wins,
    sum(if(is_first, won_value, 0)) AS first_touch_ltv,
    sum(if(is_last, won_value, 0)) AS last_touch_ltv,
    sum(won_value::DOUBLE / kind_count) AS equal_share_ltv
FROM placed
GROUP BY ALL
