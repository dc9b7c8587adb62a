-- Each inbound lead's equal share of its month's advertising.
-- uses: costed_leads
SELECT lead_id, sourced_month, month_leads, advertising_cac
FROM costed_leads
WHERE sales_channel = 'Inbound'
