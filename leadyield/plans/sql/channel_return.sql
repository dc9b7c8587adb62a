-- The report by channel.
-- uses: standard_texts
SELECT * EXCLUDE (dimension, segment) FROM standard_texts WHERE dimension = 'all'
