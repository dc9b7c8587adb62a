-- The published views before and after the lead changes.
-- uses: view_rows, changed_wide_fact
SELECT 'before' AS reading, * FROM view_rows
UNION ALL
SELECT 'after', *
FROM (
    WITH
        wide_fact AS (FROM changed_wide_fact),
        funnel_cells AS ({{funnel_cells}}),
        segment_totals AS ({{segment_totals}}),
        segment_texts AS ({{segment_texts}}),
        standard_texts AS ({{standard_texts}})
    {{view_rows}}
)
