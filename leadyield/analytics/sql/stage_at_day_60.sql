-- Each lead with the last change of its deal up to its checkpoint.
-- uses: described_leads, cleaned_opportunity_changes
SELECT
    sales_channel, sourced_month, deal_state,
    if(deal_state = 'has_deal', stage, NULL) AS stage_name,
    count(*) AS lead_count
FROM (
    SELECT
        sales_channel, sourced_month, c.stage_name AS stage,
        CASE
            WHEN l.sourced_date + 60 > ALL (SELECT changed_at FROM opportunity_changes)
                THEN 'too_young'
            WHEN c.change_type IS NULL THEN 'no_deal'
            WHEN c.change_type = 'delete' THEN 'deleted'
            ELSE 'has_deal'
        END AS deal_state
    FROM (SELECT *, row_number() OVER () AS row_no FROM described_leads) l
    LEFT JOIN cleaned_opportunity_changes c
        ON c.opportunity_id = l.converted_opportunity_id AND c.changed_at <= l.sourced_date + 60
    WHERE l.sourced_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY changed_at DESC, change_id DESC) = 1
)
GROUP BY ALL
