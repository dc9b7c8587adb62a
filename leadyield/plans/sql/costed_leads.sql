-- Leads with their shares of spend, worked out in whole millionths.
-- uses: described_leads, monthly_spend
SELECT
    *,
    (coalesce((2 * ad_millionths + month_leads) // (2 * month_leads), 0)::DECIMAL(30, 0)
        * 0.000001)::DECIMAL(24, 6) AS advertising_cac,
    (coalesce(
        sign(activity_score) * sign(month_score) * (
            (2 * pay_millionths * abs(activity_score) + abs(month_score))
            // nullif(2 * abs(month_score), 0)
        ),
        0
    )::DECIMAL(30, 0) * 0.000001)::DECIMAL(24, 6) AS salary_cac,
    if(sales_channel = 'Inbound', salary_cac, 0) AS inbound_salary_cac,
    if(sales_channel = 'Outbound', salary_cac, 0) AS outbound_salary_cac,
    (advertising_cac + salary_cac)::DECIMAL(24, 6) AS total_cac
FROM (
    SELECT
        l.*,
        (ad.spend * 1000000)::HUGEINT AS ad_millionths,
        (pay.spend * 1000000)::HUGEINT AS pay_millionths,
        count(*) OVER cohort AS month_leads,
        if(sourced_month IS NULL, NULL, sum(activity_score) OVER cohort)::BIGINT AS month_score
    FROM described_leads l
    LEFT JOIN monthly_spend ad
        ON ad.month = sourced_month
        AND ad.cost_line = if(sales_channel = 'Inbound', 'advertising', NULL)
    LEFT JOIN monthly_spend pay
        ON pay.month = sourced_month AND pay.cost_line = lower(sales_channel) || '_salary'
    WINDOW cohort AS (PARTITION BY sales_channel, sourced_month)
)
