WITH RECURSIVE docs AS MATERIALIZED (
    SELECT doc, doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words
    FROM ${lowered_documents}
), words AS (
    SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs
), shingles AS (
    SELECT DISTINCT doc, list(word) OVER (
        PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS shingle
    FROM words
    QUALIFY len(shingle) = 4 OR place = 1
), sized AS (
    SELECT doc, shingle, count(*) OVER (PARTITION BY doc) AS size FROM shingles
), links AS MATERIALIZED (
    SELECT a.doc, b.doc AS other
    FROM sized AS a JOIN sized AS b USING (shingle)
    GROUP BY a.doc, b.doc, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc, doc_id AS reached_id FROM docs
    UNION
    SELECT other, reached_id FROM reached JOIN links USING (doc)
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(reached_id) AS component_id
FROM docs JOIN reached USING (doc) LEFT JOIN (SELECT DISTINCT doc, size FROM sized) USING (doc)
GROUP BY doc, doc_id, size
