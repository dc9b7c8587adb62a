-- The change in net return from the old month "o" to the new month "n", one factor at a time.
-- uses: wide_fact
WITH
    totals AS (
        SELECT sales_channel, sourced_month, {{return_totals}}
        FROM wide_fact f
        WHERE sourced_month IS NOT NULL
        GROUP BY ALL
    ),
    factors AS (
        SELECT
            *,
            (total_ltv - total_cac)::DECIMAL(38, 6) AS net_return,
            won_count / lead_count AS win_rate,
            if(won_count = 0, 0, total_ltv::DOUBLE / won_count) AS worth,
            total_cac::DOUBLE / lead_count AS cost
        FROM totals
    )
SELECT
    n.sales_channel,
    n.sourced_month,
    n.net_return,
    n.net_return - o.net_return AS return_change,
    (n.lead_count - o.lead_count) * o.net_return::DOUBLE / o.lead_count AS volume_effect,
    n.lead_count * (n.win_rate - o.win_rate) * o.worth AS win_rate_effect,
    n.won_count * (n.worth - o.worth) AS value_effect,
    n.lead_count * (o.cost - n.cost) AS cost_effect
FROM factors n
JOIN factors o
    ON o.sales_channel = n.sales_channel
    AND date_diff('month', o.sourced_month, n.sourced_month) = 1
