-- The verdicts without their detail, which is free text.
WITH counted AS (
    SELECT file_name, replace(file_name, '.json', '') AS id, len(documents) AS held
    FROM match_files
    LEFT JOIN ${readable_files} USING (file_name)
)
SELECT
    file_name,
    id,
    coalesce(held, 0) AS n_documents,
    CASE
        WHEN held IS NULL THEN 'unreadable'
        WHEN held = 0 THEN 'no_documents'
        WHEN sum(held) OVER (PARTITION BY id) > 1 THEN 'duplicate_id'
        ELSE 'ok'
    END AS verdict
FROM counted
