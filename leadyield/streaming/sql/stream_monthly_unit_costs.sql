-- Cost per lead and per touch of each channel and month.
-- uses: costed_leads
SELECT
    sales_channel,
    sourced_month,
    count(*) AS lead_count,
    sum(activity_score)::BIGINT AS month_score,
    coalesce(max(ad_millionths) / 1000000 / count(*), 0) AS advertising_per_lead,
    coalesce(max(pay_millionths) / 1000000 / nullif(sum(activity_score), 0), 0) AS salary_per_touch
FROM costed_leads
GROUP BY sales_channel, sourced_month
