-- The ten words with the highest count times log lift for each lost reason.
-- uses: stage_opportunities
WITH
    notes AS (
        SELECT
            nullif(trim(folded[1], ' '), '') AS lost_reason,
            list_distinct(regexp_extract_all(folded[2], '\pL{3,}')) AS terms,
            count(*) OVER () AS all_notes,
            count(*) OVER (PARTITION BY lost_reason) AS reason_notes
        FROM (
            SELECT [{{fold_case}} FOR raw IN [lost_reason_c, closed_lost_notes_c]] AS folded
            FROM stage_opportunities
            WHERE closed_lost_notes_c IS NOT NULL AND trim(lost_reason_c, ' ') <> ''
        )
    ),
    lifts AS (
        SELECT
            lost_reason, term, count(*) AS note_count,
            count(*) * all_notes / (reason_notes * sum(count(*)) OVER (PARTITION BY term)) AS lift
        FROM (SELECT *, unnest(terms) AS term FROM notes)
        GROUP BY lost_reason, term, all_notes, reason_notes
    )
SELECT
    lost_reason,
    row_number() OVER (PARTITION BY lost_reason ORDER BY note_count * ln(lift) DESC, term)::INTEGER
        AS term_rank,
    term, note_count, lift,
    note_count * ln(lift) AS score
FROM lifts
WHERE lift > 1
QUALIFY term_rank <= 10
