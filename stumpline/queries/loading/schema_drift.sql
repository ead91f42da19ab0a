SELECT
    array_to_string(keys, '.') AS path,
    count(*) AS n_values,
    count(DISTINCT (file_name, document_no)) AS n_documents,
    min(file_name) AS first_file
FROM ${document_nodes}
WHERE declared IS NULL
GROUP BY ALL
