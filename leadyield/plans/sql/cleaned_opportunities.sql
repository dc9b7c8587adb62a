-- Opportunities with a trimmed id and repaired dates, copies included.
SELECT * RENAME (
    created_date AS created_ts,
    demo_time AS demo_ts,
    last_sales_call_date_time AS last_sales_call_ts
)
FROM (
    SELECT * REPLACE (
        trim(opportunity_id, ' ') AS opportunity_id,
        [{{read_date}} FOR raw IN [demo_set_date]][1] AS demo_set_date,
        [{{read_date}} FOR raw IN [close_date]][1] AS close_date
    )
    FROM opportunities
)
