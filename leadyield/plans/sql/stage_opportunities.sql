-- Each distinct cleaned opportunity row once.
-- uses: cleaned_opportunities
SELECT DISTINCT * FROM cleaned_opportunities
