-- The report by channel and month, with all measures.
-- uses: segment_texts
SELECT sales_channel, segment::DATE AS sourced_month, * EXCLUDE (sales_channel, dimension, segment)
FROM segment_texts
WHERE dimension = 'sourced_month'
