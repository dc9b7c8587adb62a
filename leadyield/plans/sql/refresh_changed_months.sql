-- The fact after the lead changes.
-- uses: changed_wide_fact
WITH wide_fact AS (FROM changed_wide_fact)
{{lead_opportunity_fact}}
