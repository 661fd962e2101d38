WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT doc_id, pair[1] || ' ' || pair[2] AS shingle
    FROM (SELECT doc_id, unnest(list_zip(words, words[2:], true)) AS pair FROM texts)
    UNION SELECT doc_id, words[1] FROM texts WHERE len(words) = 1),
sizes AS (
    SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
shared AS (
    SELECT a.doc_id AS node, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT node, other FROM shared JOIN sizes a ON a.doc_id = node JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 80 * (a.size + b.size - common)),
reached(doc_id, node) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links USING (node))
SELECT doc_id, size AS n_shingles, min(node) AS component_id, min(node) = doc_id AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, size
