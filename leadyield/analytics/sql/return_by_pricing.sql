-- Every row valued under every price list.
-- uses: wide_fact
SELECT *, {{net_return_percent}} AS net_return_rate
FROM (
    SELECT
        sales_channel, location_count_segment, take_percent, monthly_fee, lifetime_months,
        coalesce(
            sum(
                (predicted_sales_amount::DECIMAL(28, 2) * take_percent * 0.01 + monthly_fee)
                * lifetime_months
            ) FILTER (won),
            0
        ) AS total_ltv,
        sum(f.total_cac) AS total_cac
    FROM
        wide_fact f,
        unnest([3, 5, 7]) a (take_percent),
        unnest([0, 300, 500]) b (monthly_fee),
        unnest([12, 24, 36]) c (lifetime_months)
    WHERE reported
    GROUP BY ALL
)
