-- Wins and salary cost by activity score, with running shares.
-- uses: wide_fact
SELECT
    *,
    sum(lead_count) OVER (channel ORDER BY activity_score DESC)::BIGINT AS leads_at_or_above,
    sum(won_count) OVER (channel ORDER BY activity_score) / nullif(sum(won_count) OVER channel, 0)
        AS won_share_to_here,
    sum(salary_cac) OVER (channel ORDER BY activity_score)::DOUBLE
        / nullif(sum(salary_cac) OVER channel, 0) AS salary_share_to_here
FROM (
    SELECT
        sales_channel, activity_score, count(*) AS lead_count, count(*) FILTER (won) AS won_count,
        sum(f.salary_cac) AS salary_cac
    FROM wide_fact f
    WHERE reported
    GROUP BY ALL
)
WINDOW channel AS (PARTITION BY sales_channel)
