-- The distance between each cohort's segment shares and those of its channel.
-- uses: described_leads
WITH
    labelled AS (
        SELECT
            sales_channel,
            sourced_month,
            unnest(['location_count_segment', 'marketplaces_segment', 'online_ordering_segment'])
                AS dimension,
            unnest([location_count_segment, marketplaces_segment, online_ordering_segment])
                AS segment
        FROM described_leads
        WHERE sourced_month IS NOT NULL
    ),
    counted AS (
        SELECT DISTINCT
            *,
            count(*) OVER (PARTITION BY sales_channel, dimension, sourced_month, segment) AS here,
            count(*) OVER (PARTITION BY sales_channel, dimension, sourced_month) AS lead_count,
            count(*) OVER (PARTITION BY sales_channel, dimension, segment) AS usually,
            count(*) OVER (PARTITION BY sales_channel, dimension) AS everyone
        FROM labelled
    ),
    gains AS (
        SELECT *, (here * everyone - usually * lead_count) / (lead_count * everyone) AS gain
        FROM counted
    )
SELECT
    sales_channel, sourced_month, dimension, lead_count,
    1 - sum(least(here / lead_count, usually / everyone)) AS mix_shift,
    first(segment ORDER BY gain DESC, segment DESC) AS top_segment,
    max(gain) AS top_segment_gain
FROM gains
GROUP BY ALL
