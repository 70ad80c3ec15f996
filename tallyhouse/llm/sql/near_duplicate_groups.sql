WITH RECURSIVE worded AS (
    SELECT
        doc_id,
        regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
        ) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, unnest(if(len(words) < 2, words, [
        pair[1] || ' ' || pair[2] FOR pair IN list_zip(words[:-2], words[2:])
    ])) AS shingle
    FROM worded
),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
),
overlap AS (
    SELECT one.doc_id AS source, other.doc_id AS target, count(*) AS shared
    FROM shingles AS one JOIN shingles AS other USING (shingle)
    GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT source, target
    FROM overlap JOIN sizes AS one ON one.doc_id = source JOIN sizes AS other ON other.doc_id = target
    WHERE 100 * shared >= 80 * (one.n_shingles + other.n_shingles - shared)
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, target FROM reached JOIN links ON source = other
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = component_id AS kept
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
