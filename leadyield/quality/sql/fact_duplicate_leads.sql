-- The lead ids with more than one fact row.
-- uses: wide_fact
SELECT lead_id, count(*) AS row_count FROM wide_fact GROUP BY lead_id HAVING row_count > 1
