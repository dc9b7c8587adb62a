-- The open changes that are followed by more than 336 hours of silence.
-- uses: cleaned_opportunity_changes
SELECT
    change_id,
    opportunity_id,
    stage_name,
    changed_at AS quiet_since,
    lead(changed_at) OVER (PARTITION BY opportunity_id ORDER BY changed_at, change_id) AS resumed_at
FROM cleaned_opportunity_changes
QUALIFY coalesce(resumed_at, max(changed_at) OVER ()) > changed_at + INTERVAL 336 HOUR
    AND change_type <> 'delete'
    AND coalesce(stage_name, '') NOT IN ('Closed Won', 'Closed Lost')
