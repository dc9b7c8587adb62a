-- The amount that the digits and the decimal comma of the text "raw" name.
try_cast(
    replace(regexp_extract(regexp_replace(raw, '[^0-9,]', '', 'g'), '.*\d.*'), ',', '.')
    AS DECIMAL(18, 2)
)
