-- The cost of each channel and month under the booked and under the revised spend.
-- uses: wide_fact, restated_spend
WITH
    restated AS (
        WITH monthly_spend AS (FROM restated_spend), costed_leads AS ({{costed_leads}})
        {{wide_fact}}
    )
SELECT *, cac_after - cac_before AS cac_change
FROM (
    SELECT sales_channel, sourced_month, count(*) AS fact_rows, sum(total_cac) AS cac_before
    FROM wide_fact
    GROUP BY ALL
)
JOIN (SELECT sales_channel, sourced_month, sum(total_cac) AS cac_after FROM restated GROUP BY ALL)
    USING (sales_channel, sourced_month)
