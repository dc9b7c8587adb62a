-- In a new target there is nothing to reuse.
-- uses: refresh_mart
SELECT *, false AS reused FROM refresh_mart
