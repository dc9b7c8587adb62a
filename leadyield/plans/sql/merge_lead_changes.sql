-- The staged leads after the latest change of each id.
-- uses: stage_leads, cleaned_lead_changes
SELECT * FROM stage_leads ANTI JOIN cleaned_lead_changes USING (lead_id)
UNION ALL
SELECT * EXCLUDE (change_id, change_type, changed_at, published_at)
FROM cleaned_lead_changes
QUALIFY row_number() OVER (PARTITION BY lead_id ORDER BY changed_at DESC, change_id DESC) = 1
    AND change_type <> 'delete'
