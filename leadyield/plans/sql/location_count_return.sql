-- The inbound report by size band.
-- uses: standard_texts
SELECT * EXCLUDE (dimension) RENAME (segment AS location_count_segment)
FROM standard_texts
WHERE dimension = 'location_count_segment' AND sales_channel = 'Inbound'
