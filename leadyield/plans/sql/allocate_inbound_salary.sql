-- Each inbound lead's share of the inbound team's pay.
-- uses: costed_leads
SELECT lead_id, sourced_month, activity_score, month_score, inbound_salary_cac
FROM costed_leads
WHERE sales_channel = 'Inbound'
