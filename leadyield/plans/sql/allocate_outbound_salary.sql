-- Each outbound lead's share of the outbound team's pay.
-- uses: costed_leads
SELECT lead_id, sourced_month, activity_score, month_score, outbound_salary_cac
FROM costed_leads
WHERE sales_channel = 'Outbound'
