-- The winning version of each opportunity.
-- uses: stage_opportunities
SELECT *, count(*) OVER (PARTITION BY opportunity_id) AS version_count
FROM stage_opportunities
WHERE opportunity_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY opportunity_id
    ORDER BY
        last_sales_call_ts DESC, close_date DESC, stage_name DESC, lost_reason_c DESC,
        closed_lost_notes_c DESC, business_issue_c DESC, how_did_you_hear_about_us_c DESC,
        account_id DESC, created_ts DESC, demo_ts DESC, demo_set_date DESC
) = 1
