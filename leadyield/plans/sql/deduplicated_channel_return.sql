-- The channel report as numbers, built in full from one version of each lead and deal.
-- uses: unique_leads, resolve_opportunity_conflicts, monthly_spend
WITH
    stage_leads AS (FROM unique_leads),
    stage_opportunities AS (FROM resolve_opportunity_conflicts),
    described_leads AS ({{described_leads}}),
    costed_leads AS ({{costed_leads}}),
    wide_fact AS ({{wide_fact}}),
    funnel_cells AS ({{funnel_cells}}),
    segment_totals AS ({{segment_totals}})
SELECT
    sales_channel,
    lead_total_count,
    100 * lead_connected_count / nullif(lead_total_count, 0) AS lead_connected_rate,
    100 * lead_converted_count / nullif(lead_connected_count, 0) AS lead_converted_rate,
    won_count,
    100 * won_count / nullif(lead_converted_count, 0) AS won_rate,
    100 * won_count / nullif(lead_total_count, 0) AS lead_won_rate,
    total_cac,
    total_return,
    100 * total_return::DOUBLE / nullif(total_cac, 0) AS return_rate
FROM segment_totals
WHERE dimension = 'all'
