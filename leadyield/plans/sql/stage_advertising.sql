-- Advertising rows with a month, a currency and an amount.
SELECT
    [{{read_month}} FOR raw IN [e.month]][1] AS month,
    trim(translate(advertising, '0123456789,', ''), ' ') AS currency,
    [{{read_money}} FOR raw IN [advertising]][1] AS advertising_amount
FROM expenses_advertising e
