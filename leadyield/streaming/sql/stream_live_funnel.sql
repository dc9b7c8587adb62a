-- Funnel counts of the merged leads.
-- uses: merge_lead_changes
SELECT
    sales_channel,
    sourced_month,
    count(*) AS lead_count,
    count(*) FILTER (connected_with_decision_maker) AS connected_count,
    count(*) FILTER (status = 'Converted') AS converted_count,
    sum(activity_score)::BIGINT AS month_score
FROM (WITH stage_leads AS (FROM merge_lead_changes) {{described_leads}})
GROUP BY ALL
