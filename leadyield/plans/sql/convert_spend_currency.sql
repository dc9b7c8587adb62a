-- Each lead's costs from the spend in US$, and how far their total lies from the booked one.
-- uses: described_leads, monthly_spend, stage_advertising, stage_salaries
WITH
    booked AS (
        SELECT * REPLACE (translate(currency, '.+- ' || chr(160) || chr(8239), '') AS currency)
        FROM (
            SELECT month, 'advertising' AS cost_line, currency, advertising_amount AS amount
            FROM stage_advertising
            UNION ALL
            SELECT month, 'inbound_salary', inbound_currency, inbound_amount FROM stage_salaries
            UNION ALL
            SELECT month, 'outbound_salary', outbound_currency, outbound_amount FROM stage_salaries
        )
    ),
    rates AS (
        SELECT * REPLACE ([{{read_month}} FOR raw IN [r.month]][1] AS month)
        FROM exchange_rates r
        WHERE usd_micros > 0
    ),
    converted AS (
        SELECT
            month,
            cost_line,
            ((amount::DECIMAL(30, 2) * 100)::HUGEINT * if(currency IN ('', '$', 'US$'), 1000000, (
                SELECT usd_micros
                FROM rates r
                WHERE r.currency = b.currency AND r.month <= b.month
                ORDER BY r.month DESC, rate_id DESC
                LIMIT 1
            )) + 500000) // 1000000 AS cents
        FROM booked b
    ),
    numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM described_leads),
    as_booked AS (WITH described_leads AS (FROM numbered) {{costed_leads}}),
    in_dollars AS (
        WITH
            described_leads AS (FROM numbered),
            monthly_spend AS (
                SELECT month, cost_line, sum(cents)::DECIMAL(28, 0) * 0.01 AS spend
                FROM converted
                WHERE cents < 1000000000000000000
                GROUP BY ALL
            )
        {{costed_leads}}
    )
SELECT
    d.lead_id, d.sales_channel, d.sourced_month, d.advertising_cac, d.inbound_salary_cac,
    d.outbound_salary_cac, d.total_cac, d.total_cac - b.total_cac AS cac_change
FROM in_dollars d
JOIN as_booked b USING (row_no)
