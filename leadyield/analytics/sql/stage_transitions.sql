-- Each spell that ended in a change of stage, paired with the next one.
-- uses: opportunity_stage_history
SELECT
    a.stage_name AS from_stage,
    b.stage_name AS to_stage,
    count(*) AS move_count,
    count(DISTINCT a.opportunity_id) AS opportunity_count,
    count(*) / sum(count(*)) OVER (PARTITION BY a.stage_name) AS move_share,
    avg(epoch_us(a.valid_to) - epoch_us(a.valid_from)) / 3600000000 AS mean_hours
FROM opportunity_stage_history a
JOIN opportunity_stage_history b
    ON b.opportunity_id = a.opportunity_id AND b.spell_no = a.spell_no + 1
WHERE a.ended_by = 'stage_change'
GROUP BY a.stage_name, b.stage_name
