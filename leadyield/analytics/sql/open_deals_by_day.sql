-- Every midnight of the feed, joined with the open spells in force then.
-- uses: opportunity_stage_history
SELECT
    midnight::DATE AS snapshot_date,
    stage_name,
    count(*) AS open_count,
    count(*) FILTER (valid_from < midnight - INTERVAL 30 DAY) AS stale_count
FROM (
    SELECT unnest(generate_series(min(changed_at)::DATE, max(changed_at)::DATE + 1, INTERVAL 1 DAY))
    FROM opportunity_changes
) d (midnight)
JOIN opportunity_stage_history
    ON valid_from <= midnight AND coalesce(valid_to, TIMESTAMP 'infinity') > midnight
WHERE coalesce(stage_name, '') NOT IN ('Closed Won', 'Closed Lost')
GROUP BY ALL
