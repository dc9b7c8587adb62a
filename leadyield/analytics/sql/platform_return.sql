-- Each row's totals, divided equally among its marketplaces and among its ordering tools.
-- uses: wide_fact
SELECT
    sales_channel, list_kind, item,
    sum(weight) AS lead_credit,
    sum(weight * won::INTEGER) AS won_credit,
    sum(weight * won_value) AS ltv_credit,
    sum(weight * total_cac) AS cac_credit
FROM (
    SELECT *, unnest(if(items = [], [NULL], items)) AS item, 1 / greatest(len(items), 1) AS weight
    FROM (
        SELECT *, 'marketplace' AS list_kind, marketplaces AS items FROM wide_fact
        UNION ALL
        SELECT *, 'online_ordering', ordering_tools FROM wide_fact
    )
    WHERE reported
)
GROUP BY ALL
