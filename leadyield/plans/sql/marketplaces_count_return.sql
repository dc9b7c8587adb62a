-- The inbound report by number of marketplaces.
-- uses: standard_texts
SELECT
    sales_channel,
    segment::INTEGER AS marketplaces_count,
    * EXCLUDE (sales_channel, dimension, segment)
FROM standard_texts
WHERE dimension = 'marketplaces_count' AND sales_channel = 'Inbound'
