-- The wide fact, built in full from the merged leads.
-- uses: merge_lead_changes, stage_opportunities, monthly_spend
WITH
    stage_leads AS (FROM merge_lead_changes),
    described_leads AS ({{described_leads}}),
    costed_leads AS ({{costed_leads}})
{{wide_fact}}
