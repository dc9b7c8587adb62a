-- Value, cost and return of every segment.
-- uses: segment_totals
SELECT
    sales_channel, dimension, segment, location_count, total_ltv, total_cac, total_return,
    100 * total_return::DOUBLE / nullif(total_cac, 0) AS return_rate
FROM segment_totals
WHERE dimension <> 'all'
