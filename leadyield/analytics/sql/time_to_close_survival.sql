-- The Kaplan-Meier curve of each business issue.
-- uses: stage_opportunities
SELECT
    *,
    product(1 - closed_count / at_risk) OVER (PARTITION BY business_issue_c ORDER BY duration_days)
        AS still_open
FROM (
    SELECT
        business_issue_c,
        duration_days,
        sum(count(*)) OVER (PARTITION BY business_issue_c ORDER BY duration_days DESC)::BIGINT
            AS at_risk,
        count(closed_on) AS closed_count,
        count(*) - count(closed_on) AS censored_count
    FROM (
        SELECT
            business_issue_c,
            if(
                stage_name IN ('Closed Won', 'Closed Lost') AND close_date < DATE '2024-10-01',
                close_date,
                NULL
            ) AS closed_on,
            (coalesce(closed_on, DATE '2024-10-01') - created_ts::DATE)::INTEGER AS duration_days
        FROM stage_opportunities
        WHERE created_ts < TIMESTAMP '2024-10-01'
    )
    WHERE duration_days >= 0
    GROUP BY business_issue_c, duration_days
)
