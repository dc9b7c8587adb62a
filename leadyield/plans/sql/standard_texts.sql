-- The nine measures of the standard reports, for every segment.
-- uses: segment_texts
SELECT * EXCLUDE (lead_connected_count, lead_converted_count, lost_count, location_count, total_ltv)
FROM segment_texts
