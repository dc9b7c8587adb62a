-- The 25 most valuable open leads of each channel and segment.
-- uses: described_leads
SELECT
    sales_channel, location_count_segment, online_ordering_segment,
    row_number() OVER (
        PARTITION BY sales_channel, location_count_segment, online_ordering_segment
        ORDER BY max(l.annual_account_value) DESC, lead_id
    )::INTEGER AS lead_rank,
    lead_id,
    max(l.annual_account_value) AS annual_account_value
FROM described_leads l
WHERE lead_id IS NOT NULL
    AND l.annual_account_value IS NOT NULL
    AND converted_opportunity_id IS NULL
    AND coalesce(status, '') NOT IN ('Converted', 'Disqualified')
GROUP BY sales_channel, location_count_segment, online_ordering_segment, lead_id
QUALIFY lead_rank <= 25
