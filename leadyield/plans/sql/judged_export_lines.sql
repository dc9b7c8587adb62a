-- Each export line with its unquoted fields "f" and its outcome.
SELECT
    *,
    CASE
        WHEN line_text = '' OR starts_with(line_text, 'lead_id,') THEN 'skipped'
        WHEN len(raw_fields) <> 19 OR array_to_string(raw_fields, ',') <> line_text THEN 'bad_shape'
        WHEN list_contains(
            [regexp_full_match(v, '-?\d{1,18}') FOR v IN [f[4], f[5], f[6], f[17]]]
            || [
                v IS NOT DISTINCT FROM strftime(try_cast(v AS TIMESTAMP), '%Y-%m-%d %H:%M:%S')
                    AND length(v) = 19
                FOR v IN f[7:12]
            ]
            || [lower(f[18]) IN ('true', 'false')],
            false
        ) THEN 'bad_value'
        ELSE 'accepted'
    END AS outcome
FROM (
    SELECT
        *,
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS raw_fields,
        [nullif(if(v[1] = '"', replace(v[2:-2], '""', '"'), v), '') FOR v IN raw_fields] AS f
    FROM lead_export_lines
)
