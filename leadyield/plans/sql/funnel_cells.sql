-- The reported fact rows, summed over seven dimensions.
-- uses: wide_fact
SELECT *, (total_ltv - total_cac)::DECIMAL(38, 6) AS total_return
FROM (
    SELECT
        sales_channel, stage_name, sourced_month, location_count_segment,
        how_did_you_hear_about_us_c, marketplaces_count, online_ordering_segment,
        count(*) AS lead_total_count,
        count(*) FILTER (connected_with_decision_maker) AS lead_connected_count,
        count(*) FILTER (status = 'Converted') AS lead_converted_count,
        count(*) FILTER (stage_name = 'Closed Lost') AS lost_count,
        count(*) FILTER (won) AS won_count,
        sum(if(won, f.location_count, 0))::BIGINT AS location_count,
        sum(if(won, annual_account_value, 0)) AS total_ltv,
        sum(f.total_cac) AS total_cac
    FROM wide_fact f
    WHERE reported
    GROUP BY ALL
)
