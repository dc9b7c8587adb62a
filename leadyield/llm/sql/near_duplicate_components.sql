-- Compares every two documents that share a trigram, and follows the links. Ids must be unique.
WITH RECURSIVE
lowered AS (
    SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
),
words AS (
    SELECT doc_id, unnest(own) AS word, generate_subscripts(own, 1) AS place, len(own) AS n_words
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS own FROM lowered)
),
shingles AS (
    SELECT DISTINCT
        doc_id,
        concat_ws(' ', word, lead(word, 1) OVER in_text, lead(word, 2) OVER in_text) AS shingle
    FROM words
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 2, 1)
),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
),
sized AS (FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT a.doc_id AS origin, b.doc_id AS destination
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 90 * (a.n_shingles + b.n_shingles - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS other FROM sizes
    UNION
    SELECT doc_id, destination FROM reached JOIN links ON other = origin
),
degrees AS (
    SELECT doc_id, count(*) FILTER (destination <> doc_id) AS n_links
    FROM sizes LEFT JOIN links ON doc_id = origin
    GROUP BY doc_id
)
SELECT doc_id, n_shingles, min(other) AS component_id, n_links
FROM sizes JOIN reached USING (doc_id) JOIN degrees USING (doc_id)
GROUP BY ALL
