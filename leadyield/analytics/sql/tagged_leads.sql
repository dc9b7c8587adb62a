-- Each staged lead with its sorted tags.
-- uses: described_leads
SELECT
    lead_id, status, converted_opportunity_id,
    list_sort(
        ['cuisine:' || item FOR item IN cuisines]
        || ['marketplace:' || item FOR item IN marketplaces]
        || ['online_ordering:' || item FOR item IN ordering_tools]
    ) AS tags
FROM described_leads
