WITH documents AS (${json_documents}),
fields AS (
    SELECT unnest(json_keys(document)) AS column_name, unnest(json_type(document, '$.*')) AS stored
    FROM documents
),
kinds AS (
    SELECT
        column_name,
        CASE
            WHEN stored IN ('OBJECT', 'ARRAY', 'BOOLEAN') THEN lower(stored)
            WHEN stored = 'VARCHAR' THEN 'string'
            WHEN stored <> 'NULL' THEN 'number'
        END AS kind
    FROM fields
)
SELECT
    column_name,
    if(count(DISTINCT kind) = 1, min(kind), 'variant') AS type,
    count(kind) < (SELECT count(*) FROM documents) AS nullable,
    count(kind) AS n_documents
FROM kinds
GROUP BY column_name
