-- The lead ids whose sorted lists of fact rows differ before and after the lead changes.
-- uses: lead_opportunity_fact, refresh_changed_months
WITH bags AS (
    SELECT
        side,
        lead_id,
        count(*) AS n,
        sum(total_cac) AS cac,
        list_sort(list(row(*COLUMNS(* EXCLUDE (side))))) AS whole,
        list_sort(list(row(*COLUMNS(lambda c: c <> 'side' AND c NOT LIKE '%cac')))) AS content
    FROM (
        SELECT 'before' AS side, * FROM lead_opportunity_fact
        UNION ALL
        SELECT 'after', * FROM refresh_changed_months
    )
    GROUP BY side, lead_id
)
SELECT
    coalesce(b.lead_id, a.lead_id) AS lead_id,
    CASE
        WHEN b.n IS NULL THEN 'added'
        WHEN a.n IS NULL THEN 'removed'
        WHEN a.content IS NOT DISTINCT FROM b.content THEN 'recosted'
        ELSE 'edited'
    END AS change_kind,
    coalesce(b.n, 0) AS rows_before,
    coalesce(a.n, 0) AS rows_after,
    b.cac AS cac_before,
    a.cac AS cac_after
FROM (FROM bags WHERE side = 'before') b
FULL JOIN (FROM bags WHERE side = 'after') a ON a.lead_id IS NOT DISTINCT FROM b.lead_id
WHERE a.whole IS DISTINCT FROM b.whole
