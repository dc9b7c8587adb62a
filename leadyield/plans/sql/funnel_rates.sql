-- Funnel counts and rates of every segment.
-- uses: segment_totals
SELECT
    sales_channel, dimension, segment,
    lead_total_count, lead_connected_count, lead_converted_count, lost_count, won_count,
    100 * lead_connected_count / nullif(lead_total_count, 0) AS lead_connected_rate,
    100 * lead_converted_count / nullif(lead_connected_count, 0) AS lead_converted_rate,
    100 * won_count / nullif(lead_converted_count, 0) AS won_rate,
    100 * won_count / nullif(lead_total_count, 0) AS lead_won_rate
FROM segment_totals
WHERE dimension <> 'all'
