-- The bridge from leads to cuisines.
-- uses: bridge_rows
SELECT bridge_id AS lead_cuisine_id, lead_id, item AS cuisine
FROM bridge_rows
WHERE list_kind = 'cuisine'
