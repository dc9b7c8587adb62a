-- The first day of the month that the label "raw" names.
try_strptime(
    replace(regexp_extract(raw, '^[A-Za-z]{3}-\d\d$'), '-', ' 20'), '%b %Y'
)::DATE
