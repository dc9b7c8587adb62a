-- The totals of full rebuilds: before any change, with those known by mid-October, and with all.
-- uses: mart_totals, apply_feeds
WITH
    early_leads AS (FROM cleaned_lead_changes WHERE published_at < DATE '2024-10-15'),
    early_deals AS (FROM cleaned_opportunity_changes WHERE published_at < DATE '2024-10-15'),
    early_revisions AS (FROM expense_revisions WHERE revised_at < DATE '2024-10-15')
SELECT 0 AS run_no, * FROM mart_totals
UNION ALL
SELECT 1, *
FROM (
    WITH
        cleaned_lead_changes AS (FROM early_leads),
        cleaned_opportunity_changes AS (FROM early_deals),
        expense_revisions AS (FROM early_revisions),
        merge_lead_changes AS ({{merge_lead_changes}}),
        merge_opportunity_changes AS ({{merge_opportunity_changes}}),
        restated_spend AS ({{restated_spend}})
    FROM ({{apply_feeds}})
)
UNION ALL
SELECT 2, * FROM apply_feeds
