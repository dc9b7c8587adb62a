-- Leads by their standard and their corrected segment.
-- uses: described_leads
SELECT *, count(*) AS lead_count
FROM (
    SELECT
        unnest(['marketplaces', 'online_ordering', 'location_count']) AS dimension,
        unnest([marketplaces_segment, online_ordering_segment, location_count_segment])
            AS standard_segment,
        unnest([
            CASE len(marketplaces) WHEN 0 THEN 'None' WHEN 1 THEN '1' ELSE '>1' END,
            CASE len(ordering_tools) WHEN 0 THEN 'None' WHEN 1 THEN '1' ELSE '>1' END,
            if(location_count >= 1, location_count_segment, 'Unknown')
        ]) AS corrected_segment
    FROM described_leads
)
GROUP BY ALL
