-- The fact rows that have a deal.
-- uses: wide_fact
SELECT
    lead_id, opportunity_id, sales_channel, sourced_month, annual_account_value, stage_name,
    account_id, close_date
FROM wide_fact
WHERE opportunity_id IS NOT NULL
