-- One row per lead and cost line that it carries, with its weight and its rounded share.
-- uses: costed_leads
SELECT
    lead_id, sourced_month, 'advertising' AS cost_line, 1::BIGINT AS weight,
    advertising_cac AS share
FROM costed_leads
WHERE sales_channel = 'Inbound'
UNION ALL
SELECT lead_id, sourced_month, lower(sales_channel) || '_salary', activity_score, salary_cac
FROM costed_leads
