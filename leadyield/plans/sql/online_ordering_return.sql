-- The inbound report by use of ordering tools.
-- uses: standard_texts
SELECT * EXCLUDE (dimension) RENAME (segment AS online_ordering_segment)
FROM standard_texts
WHERE dimension = 'online_ordering_segment' AND sales_channel = 'Inbound'
