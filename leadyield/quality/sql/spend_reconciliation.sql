-- Spend against allocated shares, per month and cost line.
-- uses: cost_claims
SELECT
    month,
    cost_line,
    spend,
    coalesce(claims, 0) AS lead_count,
    coalesce(shares, 0) AS allocated,
    spend - allocated AS unallocated,
    CASE
        WHEN spend IS NULL THEN 'no_spend'
        WHEN claims IS NULL THEN 'no_leads'
        WHEN weights = 0 THEN 'no_activity'
        ELSE 'allocated'
    END AS outcome,
    coalesce(s.other_currency, false) AS other_currency
FROM monthly_spend s
FULL JOIN (
    SELECT
        sourced_month AS month, cost_line, count(*) AS claims, sum(share) AS shares,
        sum(weight) AS weights
    FROM cost_claims
    WHERE sourced_month IS NOT NULL
    GROUP BY ALL
) USING (month, cost_line)
