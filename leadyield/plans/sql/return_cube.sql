-- The cells summed for every subset of six dimensions.
-- uses: funnel_cells
SELECT
    grouping(
        sales_channel, sourced_month, location_count_segment, how_did_you_hear_about_us_c,
        marketplaces_count, online_ordering_segment
    )::INTEGER AS rolled_up,
    sales_channel, sourced_month, location_count_segment, how_did_you_hear_about_us_c,
    marketplaces_count, online_ordering_segment,
    sum(COLUMNS('^(lead_.*|lost|won)_count$'))::BIGINT,
    sum(COLUMNS('^total_'))
FROM funnel_cells
GROUP BY CUBE (
    sales_channel, sourced_month, location_count_segment, how_did_you_hear_about_us_c,
    marketplaces_count, online_ordering_segment
)
HAVING count(*) > 0
