-- DuckDB: each text without the runs that start earlier too and have three lines, 50 words or
-- seven places, from all windows.
WITH lines AS MATERIALIZED (
    SELECT doc_id, unnest(parts) AS line, (generate_subscripts(parts, 1) - 1)::INT AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents WHERE text != '')
),
contents AS (
    SELECT
        doc_id, number, trim(line, ' ' || chr(9) || chr(13)) AS content,
        len(regexp_extract_all(line, '[^ \t\r]+')) AS n_words
    FROM lines
    WHERE content != ''
),
ahead AS (
    SELECT
        doc_id, number, list(number) OVER onward AS numbers,
        list(content) OVER onward AS texts, list(n_words) OVER onward AS sizes
    FROM contents
    WINDOW onward AS (PARTITION BY doc_id ORDER BY number ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
),
windows AS (
    SELECT
        doc_id, number, numbers[width] AS last_number, texts[1:width] AS run,
        width = 3 OR list_sum(sizes[1:width]) >= 50 AS is_long
    FROM (SELECT *, generate_subscripts(numbers, 1) AS width FROM ahead)
),
repeats AS (
    SELECT * FROM windows
    QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, number) > 1
        AND (is_long OR count(*) OVER (PARTITION BY run) >= 7)
),
removed AS (SELECT DISTINCT doc_id, unnest(range(number, last_number + 1))::INT AS number FROM repeats),
runs AS (
    SELECT doc_id, {'first': min(number), 'last': max(number)} AS run
    FROM (SELECT *, number - row_number() OVER (PARTITION BY doc_id ORDER BY number) AS island FROM removed)
    GROUP BY doc_id, island
),
kept AS (
    SELECT doc_id, string_agg(line, chr(10) ORDER BY number) AS rest
    FROM lines ANTI JOIN removed USING (doc_id, number)
    GROUP BY ALL
)
SELECT
    doc_id,
    if(text IS NULL, NULL, coalesce(rest, '')) AS text,
    (SELECT count(*) FROM lines WHERE lines.doc_id = documents.doc_id) AS n_lines,
    (SELECT count(*) FROM removed WHERE removed.doc_id = documents.doc_id) AS n_removed,
    coalesce((SELECT list(run ORDER BY run) FROM runs WHERE runs.doc_id = documents.doc_id), [])
        AS removed_runs
FROM documents LEFT JOIN kept USING (doc_id)
