-- Each lead change once, cleaned like a staged lead.
WITH leads AS (SELECT DISTINCT * FROM lead_changes)
{{stage_leads}}
