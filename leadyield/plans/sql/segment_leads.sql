-- List counts, segments and annual value of each lead.
-- uses: described_leads
SELECT
    lead_id, marketplaces_count, marketplaces_segment, online_ordering_count,
    online_ordering_segment, cuisine_types_count, location_count_segment, annual_account_value
FROM described_leads
