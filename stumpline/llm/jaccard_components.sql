-- DuckDB: the components of documents that share 90% of their three-word shingles, from all pairs.
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts
),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER onward, lead(word, 2) OVER onward) AS shingle
    FROM placed
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 2, 1)
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
pairs AS (
    SELECT one.doc_id, other.doc_id AS partner, count(*) AS shared
    FROM shingles one JOIN shingles other ON one.shingle = other.shingle AND one.doc_id != other.doc_id
    GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT pairs.doc_id, partner
    FROM pairs JOIN sizes one USING (doc_id) JOIN sizes other ON other.doc_id = partner
    WHERE 100 * shared >= 90 * (one.n_shingles + other.n_shingles - shared)
),
reached AS (
    SELECT doc_id, doc_id AS goal FROM texts
    UNION
    SELECT reached.doc_id, partner FROM reached JOIN links ON links.doc_id = goal
)
SELECT
    doc_id,
    n_shingles,
    (SELECT min(goal) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes
