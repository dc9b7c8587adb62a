-- The bridge from leads to marketplaces.
-- uses: bridge_rows
SELECT bridge_id AS lead_marketplace_id, lead_id, item AS marketplace
FROM bridge_rows
WHERE list_kind = 'marketplace'
