-- The totals of a mart that is built in full from the merged tables and the revised spend.
-- uses: merge_lead_changes, merge_opportunity_changes, restated_spend
WITH
    stage_leads AS (FROM merge_lead_changes),
    stage_opportunities AS (FROM merge_opportunity_changes),
    monthly_spend AS (FROM restated_spend),
    bridge_rows AS ({{bridge_rows}}),
    described_leads AS ({{described_leads}}),
    costed_leads AS ({{costed_leads}}),
    wide_fact AS ({{wide_fact}})
{{mart_totals}}
