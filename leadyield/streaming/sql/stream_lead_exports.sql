-- The lines of each export file by outcome.
-- uses: judged_export_lines
SELECT
    file_name,
    count(*) AS line_count,
    count(*) FILTER (outcome = 'skipped') AS skipped_count,
    count(*) FILTER (outcome = 'bad_shape') AS bad_shape_count,
    count(*) FILTER (outcome = 'bad_value') AS bad_value_count,
    count(*) FILTER (outcome = 'accepted') AS accepted_count,
    min(line_id) FILTER (outcome LIKE 'bad%') AS first_bad_line_id
FROM judged_export_lines
GROUP BY file_name
