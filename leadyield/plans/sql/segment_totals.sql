-- The cells summed per channel and segment of each dimension; "all" is the channel as a whole.
-- uses: funnel_cells
SELECT
    sales_channel, dimension, segment,
    sum(COLUMNS('^(lead_.*|lost|won|location)_count$'))::BIGINT,
    sum(COLUMNS('^total_'))
FROM (
    SELECT
        *,
        unnest([
            'all', 'sourced_month', 'location_count_segment', 'how_did_you_hear_about_us_c',
            'marketplaces_count', 'online_ordering_segment'
        ]) AS dimension,
        unnest([
            NULL, sourced_month::VARCHAR, location_count_segment, how_did_you_hear_about_us_c,
            marketplaces_count::VARCHAR, online_ordering_segment
        ]) AS segment
    FROM funnel_cells
)
GROUP BY sales_channel, dimension, segment
