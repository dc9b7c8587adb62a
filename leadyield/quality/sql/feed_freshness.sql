-- The changes of each feed and day, with their repeated deliveries and their lags.
WITH
    deliveries AS (
        SELECT 'lead_changes' AS feed, change_id, change_type, changed_at, published_at
        FROM lead_changes
        UNION ALL
        SELECT 'opportunity_changes', change_id, change_type, changed_at, published_at
        FROM opportunity_changes
    ),
    lags AS (
        SELECT
            *,
            row_number() OVER (PARTITION BY feed, change_id) = 1 AS is_first,
            (epoch_us(published_at) - epoch_us(changed_at)) / 60000000 AS minutes
        FROM deliveries
    )
SELECT
    feed,
    published_at::DATE AS published_date,
    count(*) FILTER (is_first) AS change_count,
    count(*) AS delivery_count,
    count(*) FILTER (is_first AND change_type = 'delete') AS delete_count,
    count(*) FILTER (is_first AND minutes > 60) AS late_count,
    avg(minutes) FILTER (is_first) AS mean_lag_minutes,
    max(minutes) AS max_lag_minutes
FROM lags
GROUP BY ALL
