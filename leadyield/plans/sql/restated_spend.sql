-- The spend of each month and cost line, with the latest revision in the place of what was booked.
-- uses: monthly_spend
WITH revised AS (
    SELECT month, cost_line, spend
    FROM (
        SELECT
            [{{read_month}} FOR raw IN [r.month]][1] AS month,
            [{{read_money}} FOR raw IN [amount]][1] AS spend,
            cost_line, revised_at, revision_id
        FROM expense_revisions r
    )
    WHERE month IS NOT NULL AND spend IS NOT NULL
    QUALIFY row_number()
        OVER (PARTITION BY month, cost_line ORDER BY revised_at DESC, revision_id DESC) = 1
)
FROM revised
UNION ALL
SELECT month, cost_line, spend FROM monthly_spend ANTI JOIN revised USING (month, cost_line)
