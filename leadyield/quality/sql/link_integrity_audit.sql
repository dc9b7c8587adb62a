-- The offending rows of each kind of link problem, counted by record.
-- uses: stage_leads, stage_opportunities
SELECT issue, record_id, count(*) AS row_count
FROM (
    SELECT 'converted_without_link', lead_id
    FROM stage_leads
    WHERE status = 'Converted' AND converted_opportunity_id IS NULL
    UNION ALL
    SELECT 'link_without_status', lead_id
    FROM stage_leads
    WHERE status IS DISTINCT FROM 'Converted' AND converted_opportunity_id IS NOT NULL
    UNION ALL
    SELECT 'dangling_link', lead_id
    FROM stage_leads ANTI JOIN stage_opportunities ON opportunity_id = converted_opportunity_id
    WHERE converted_opportunity_id IS NOT NULL
    UNION ALL
    SELECT 'orphan_opportunity', opportunity_id
    FROM stage_opportunities ANTI JOIN stage_leads ON opportunity_id = converted_opportunity_id
    UNION ALL
    SELECT 'conflicting_opportunity', opportunity_id
    FROM stage_opportunities
    QUALIFY count(opportunity_id) OVER (PARTITION BY opportunity_id) > 1
    UNION ALL
    SELECT 'shared_opportunity', converted_opportunity_id
    FROM stage_leads SEMI JOIN stage_opportunities ON opportunity_id = converted_opportunity_id
    QUALIFY count(*) OVER (PARTITION BY converted_opportunity_id) > 1
) t (issue, record_id)
GROUP BY ALL
