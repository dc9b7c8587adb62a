-- Each opportunity change once, cleaned like a staged opportunity.
WITH opportunities AS (SELECT DISTINCT * FROM opportunity_changes)
{{cleaned_opportunities}}
