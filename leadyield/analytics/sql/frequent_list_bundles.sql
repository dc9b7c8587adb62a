-- Common tag sets, grown one tag at a time on every single lead.
-- uses: tagged_leads
WITH RECURSIVE grown AS (
    SELECT []::VARCHAR[] AS chosen, tags AS rest, status, count(*) OVER () AS all_leads
    FROM tagged_leads
    UNION ALL
    SELECT list_append(chosen, rest[place]) AS longer, rest[place + 1:], status, all_leads
    FROM (SELECT *, unnest(range(1, len(rest) + 1)) AS place FROM grown)
    QUALIFY 200 * count(*) OVER (PARTITION BY longer) >= greatest(all_leads, 2000)
)
SELECT
    array_to_string(chosen, ',') AS bundle,
    len(chosen)::INTEGER AS bundle_size,
    count(*) AS lead_count,
    count(*) FILTER (status = 'Converted') AS converted_count
FROM grown
WHERE chosen <> []
GROUP BY chosen
