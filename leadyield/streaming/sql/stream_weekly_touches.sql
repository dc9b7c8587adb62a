-- Every touch counted in each of the seven windows that hold it.
-- uses: described_leads
SELECT
    touched_at::DATE - back::INTEGER AS window_start, sales_channel, touch_kind,
    count(*) AS touch_count
FROM
    (
        SELECT
            sales_channel,
            unnest(['form', 'call', 'text', 'meeting']) AS touch_kind,
            unnest([
                form_submission_date, first_sales_call_ts, first_text_sent_ts,
                first_meeting_booked_ts
            ]) AS touched_at
        FROM described_leads
    ),
    range(7) d (back)
WHERE touched_at IS NOT NULL
GROUP BY ALL
