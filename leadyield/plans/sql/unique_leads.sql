-- One row per lead id, and every lead without one.
-- uses: resolve_lead_conflicts, stage_leads
SELECT * EXCLUDE (version_count) FROM resolve_lead_conflicts
UNION ALL
SELECT * FROM stage_leads WHERE coalesce(lead_id, '') = ''
