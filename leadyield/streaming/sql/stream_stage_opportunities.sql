-- The streamed table equals the staged opportunities.
-- uses: stage_opportunities
SELECT * FROM stage_opportunities
