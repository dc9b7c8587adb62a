-- Wins and won value per cohort, before and after a full rebuild from the merged opportunities.
-- uses: wide_fact, costed_leads, merge_opportunity_changes
WITH
    rebuilt AS (
        WITH stage_opportunities AS (FROM merge_opportunity_changes)
        {{wide_fact}}
    ),
    sides AS (
        SELECT sales_channel, sourced_month, won, won_value, false AS is_new FROM wide_fact
        UNION ALL
        SELECT sales_channel, sourced_month, won, won_value, true FROM rebuilt
    )
SELECT
    sales_channel,
    sourced_month,
    count(*) FILTER (won AND NOT is_new) AS wins_before,
    count(*) FILTER (won AND is_new) AS wins_after,
    sum(if(is_new, 0, won_value)) AS ltv_before,
    sum(if(is_new, won_value, 0)) AS ltv_after
FROM sides
GROUP BY ALL
