-- The bridge from leads to ordering tools.
-- uses: bridge_rows
SELECT bridge_id AS lead_online_ordering_id, lead_id, item AS online_ordering
FROM bridge_rows
WHERE list_kind = 'online_ordering'
