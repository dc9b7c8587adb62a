-- The mart after a restart that found the four staged tables finished.
-- uses: refresh_mart
SELECT *, regexp_matches(object_name, '^(leads|opportunities|expenses_.*)_stg$') AS reused
FROM refresh_mart
