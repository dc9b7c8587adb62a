-- One row per lead and piece of each of its three lists.
-- uses: stage_leads
SELECT
    list_kind,
    sha256(lead_id || trim(piece, ' ')) AS bridge_id,
    lead_id,
    nullif(trim(translate(piece, '[]''', ''), ' '), '') AS item
FROM (
    SELECT lead_id, list_kind, unnest(string_split(list_text, ',')) AS piece
    FROM (
        SELECT
            lead_id,
            unnest(['cuisine', 'marketplace', 'online_ordering']) AS list_kind,
            unnest([cuisine_types_json, marketplaces_used_json, online_ordering_used_json])
                AS list_text
        FROM stage_leads
    )
)
