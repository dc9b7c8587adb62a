-- The fact rows by whether the reports cover them, and if not, why.
-- uses: wide_fact
SELECT
    sales_channel,
    CASE
        WHEN reported THEN 'reported'
        WHEN year(sourced_month) < 2024 THEN 'before_period'
        WHEN NOT reported THEN 'after_period'
        WHEN first_sales_call_ts IS NOT NULL THEN 'call_only'
        WHEN first_text_sent_ts IS NOT NULL THEN 'text_only'
        ELSE 'untouched'
    END AS coverage,
    {{return_totals}}
FROM wide_fact f
GROUP BY ALL
