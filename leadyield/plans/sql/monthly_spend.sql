-- The spend of each month and cost line that has any.
-- uses: stage_advertising, stage_salaries
SELECT month, cost_line, sum(amount) AS spend, bool_or(currency <> 'US$') AS other_currency
FROM (
    SELECT month, 'advertising' AS cost_line, currency, advertising_amount AS amount
    FROM stage_advertising
    UNION ALL
    SELECT month, 'inbound_salary', inbound_currency, inbound_amount FROM stage_salaries
    UNION ALL
    SELECT month, 'outbound_salary', outbound_currency, outbound_amount FROM stage_salaries
)
WHERE month IS NOT NULL AND amount IS NOT NULL
GROUP BY month, cost_line
