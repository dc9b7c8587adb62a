-- The report by channel and referral source.
-- uses: standard_texts
SELECT * EXCLUDE (dimension) RENAME (segment AS how_did_you_hear_about_us_c)
FROM standard_texts
WHERE dimension = 'how_did_you_hear_about_us_c'
