-- Cost per lead and per win, with earlier months looked up one by one.
-- uses: wide_fact
WITH cohorts AS (
    SELECT sales_channel, sourced_month, {{return_totals}}
    FROM wide_fact f
    WHERE sourced_month IS NOT NULL
    GROUP BY ALL
)
SELECT
    * EXCLUDE (total_ltv),
    total_cac::DOUBLE / lead_count AS cac_per_lead,
    total_cac::DOUBLE / nullif(won_count, 0) AS cac_per_win,
    cac_per_lead / (
        SELECT nullif(p.total_cac::DOUBLE / p.lead_count, 0)
        FROM cohorts p
        WHERE p.sales_channel = c.sales_channel
            AND date_diff('month', p.sourced_month, c.sourced_month) = 1
    ) AS cac_per_lead_ratio,
    (
        SELECT sum(p.total_cac)::DOUBLE / nullif(sum(p.won_count), 0)
        FROM cohorts p
        WHERE p.sales_channel = c.sales_channel
            AND date_diff('month', p.sourced_month, c.sourced_month) BETWEEN 0 AND 2
    ) AS cac_per_win_3m
FROM cohorts c
