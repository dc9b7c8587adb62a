-- The bridge rows whose number of copies differs between full builds before and after the changes.
-- uses: bridge_rows, merge_lead_changes
SELECT list_kind, bridge_id, lead_id, item, sum(side)::BIGINT AS row_delta
FROM (
    SELECT *, -1 AS side FROM bridge_rows
    UNION ALL
    SELECT *, 1 FROM (WITH stage_leads AS (FROM merge_lead_changes) {{bridge_rows}})
)
GROUP BY ALL
HAVING row_delta <> 0
