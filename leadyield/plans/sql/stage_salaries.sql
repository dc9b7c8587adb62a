-- Salary rows with a month, and a currency and an amount for each team.
SELECT
    [{{read_month}} FOR raw IN [e.month]][1] AS month,
    trim(translate(outbound_sales_team, '0123456789,', ''), ' ') AS outbound_currency,
    [{{read_money}} FOR raw IN [outbound_sales_team]][1] AS outbound_amount,
    trim(translate(inbound_sales_team, '0123456789,', ''), ' ') AS inbound_currency,
    [{{read_money}} FOR raw IN [inbound_sales_team]][1] AS inbound_amount
FROM expenses_salary_and_commissions e
