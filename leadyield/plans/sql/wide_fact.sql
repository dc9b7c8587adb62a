-- The fact with all lead columns and a few shorthands.
-- uses: costed_leads, stage_opportunities
SELECT
    l.*,
    o.* EXCLUDE (last_sales_call_ts),
    stage_name IS NOT DISTINCT FROM 'Closed Won' AS won,
    if(won, coalesce(annual_account_value, 0), 0) AS won_value,
    sourced_month BETWEEN DATE '2024-01-01' AND DATE '2024-06-01' AS reported
FROM costed_leads l
LEFT JOIN stage_opportunities o ON o.opportunity_id = l.converted_opportunity_id
