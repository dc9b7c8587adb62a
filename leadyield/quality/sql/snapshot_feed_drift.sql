-- The deals whose newest snapshot row is not what the feed said when the snapshot was taken.
-- uses: resolve_opportunity_conflicts, cleaned_opportunity_changes
WITH
    replayed AS (
        FROM cleaned_opportunity_changes
        WHERE changed_at < TIMESTAMP '2024-10-01 00:00:00'
        QUALIFY row_number() OVER (
            PARTITION BY opportunity_id ORDER BY changed_at DESC, change_id DESC
        ) = 1
    ),
    compared AS (
        SELECT
            opportunity_id,
            concat_ws(
                ',',
                if(s.stage_name IS DISTINCT FROM f.stage_name, 'stage_name', NULL),
                if(s.lost_reason_c IS DISTINCT FROM f.lost_reason_c, 'lost_reason_c', NULL),
                if(
                    s.closed_lost_notes_c IS DISTINCT FROM f.closed_lost_notes_c,
                    'closed_lost_notes_c',
                    NULL
                ),
                if(
                    s.business_issue_c IS DISTINCT FROM f.business_issue_c, 'business_issue_c', NULL
                ),
                if(
                    s.how_did_you_hear_about_us_c IS DISTINCT FROM f.how_did_you_hear_about_us_c,
                    'how_did_you_hear_about_us_c',
                    NULL
                ),
                if(s.account_id IS DISTINCT FROM f.account_id, 'account_id', NULL),
                if(s.created_ts IS DISTINCT FROM f.created_ts, 'created_ts', NULL),
                if(s.demo_ts IS DISTINCT FROM f.demo_ts, 'demo_ts', NULL),
                if(
                    s.last_sales_call_ts IS DISTINCT FROM f.last_sales_call_ts,
                    'last_sales_call_ts',
                    NULL
                ),
                if(s.demo_set_date IS DISTINCT FROM f.demo_set_date, 'demo_set_date', NULL),
                if(s.close_date IS DISTINCT FROM f.close_date, 'close_date', NULL)
            ) AS unequal,
            CASE
                WHEN change_type = 'delete' THEN if(version_count > 0, 'deleted_in_feed', NULL)
                WHEN version_count IS NULL THEN 'missing_from_snapshot'
                WHEN change_id IS NULL THEN 'missing_from_feed'
                WHEN unequal <> '' THEN 'differs'
            END AS issue,
            changed_at
        FROM resolve_opportunity_conflicts s
        FULL JOIN replayed f USING (opportunity_id)
    )
SELECT
    opportunity_id,
    issue,
    if(issue = 'differs', unequal, NULL) AS differing_columns,
    changed_at AS last_changed_at
FROM compared
WHERE issue IS NOT NULL
