-- The staged opportunities after the latest change of each id.
-- uses: stage_opportunities, cleaned_opportunity_changes
SELECT *, NULL::BIGINT AS last_change_id
FROM stage_opportunities ANTI JOIN cleaned_opportunity_changes USING (opportunity_id)
UNION ALL
SELECT * EXCLUDE (change_id, change_type, changed_at, published_at), change_id
FROM cleaned_opportunity_changes
QUALIFY row_number() OVER (PARTITION BY opportunity_id ORDER BY changed_at DESC, change_id DESC) = 1
    AND change_type <> 'delete'
