-- The fact rows per cohort, without and with the exported leads whose ids are not staged yet.
-- uses: wide_fact, stage_opportunities, load_lead_exports
WITH
    admitted AS (
        WITH
            leads AS (
                FROM load_lead_exports e
                WHERE trim(lead_id, ' ') <> ''
                    AND NOT EXISTS (FROM wide_fact f WHERE f.lead_id = trim(e.lead_id, ' '))
                QUALIFY line_id = max(line_id) OVER (PARTITION BY trim(lead_id, ' '))
            ),
            stage_leads AS ({{stage_leads}})
        {{described_leads}}
    ),
    fact_rows AS (
        SELECT sales_channel, sourced_month, false AS is_new FROM wide_fact
        UNION ALL
        SELECT sales_channel, sourced_month, true
        FROM admitted
        LEFT JOIN stage_opportunities ON opportunity_id = converted_opportunity_id
    )
SELECT
    sales_channel,
    sourced_month,
    count(*) FILTER (NOT is_new) AS rows_before,
    count(*) AS rows_after
FROM fact_rows
GROUP BY ALL
