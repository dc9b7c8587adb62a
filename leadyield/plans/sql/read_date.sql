-- The date that the text "raw" names, with a leading 00 read as 20.
try_cast(regexp_replace(regexp_extract(raw, '^\d{4}-\d\d-\d\d$'), '^00', '20') AS DATE)
