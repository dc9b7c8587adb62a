-- The runs of equal stages in each deal's changes, found by the difference of two row numbers.
-- uses: cleaned_opportunity_changes
SELECT
    opportunity_id,
    row_number() OVER (PARTITION BY opportunity_id ORDER BY min(place))::INTEGER AS spell_no,
    stage_name,
    min(changed_at) AS valid_from,
    last(next_at ORDER BY place) AS valid_to,
    count(*) AS change_count,
    last(
        CASE next_type = 'delete' WHEN true THEN 'delete' WHEN false THEN 'stage_change' END
        ORDER BY place
    ) AS ended_by
FROM (
    SELECT
        *,
        row_number() OVER deal AS place,
        lead(changed_at) OVER deal AS next_at,
        lead(change_type) OVER deal AS next_type,
        row_number() OVER (
            PARTITION BY opportunity_id, stage_name, change_type = 'delete'
            ORDER BY changed_at, change_id
        ) AS place_in_stage
    FROM cleaned_opportunity_changes
    WINDOW deal AS (PARTITION BY opportunity_id ORDER BY changed_at, change_id)
)
WHERE change_type <> 'delete'
GROUP BY opportunity_id, stage_name, place - place_in_stage
