-- The streamed table equals the staged leads.
-- uses: stage_leads
SELECT * FROM stage_leads
