-- Channel return when a lone call or text stands in for the missing one, beside the standard.
-- uses: segment_totals
WITH
    touched_leads AS (
        SELECT * REPLACE (
            coalesce(first_sales_call_ts, first_text_sent_ts) AS first_sales_call_ts,
            coalesce(first_text_sent_ts, first_sales_call_ts) AS first_text_sent_ts
        )
        FROM stage_leads
    ),
    corrected AS (
        WITH
            stage_leads AS (FROM touched_leads),
            described_leads AS ({{described_leads}}),
            costed_leads AS ({{costed_leads}})
        SELECT *, total_ltv - total_cac AS total_return, {{net_return_percent}} AS return_rate
        FROM (
            SELECT sales_channel, {{return_totals}}
            FROM ({{wide_fact}}) f
            WHERE reported
            GROUP BY ALL
        )
    )
SELECT c.*, s.lead_total_count AS standard_lead_count, s.total_return AS standard_return
FROM corrected c
LEFT JOIN segment_totals s ON s.sales_channel = c.sales_channel AND s.dimension = 'all'
