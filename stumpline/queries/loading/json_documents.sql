-- Each document of the JSON files, whether or not it fits the declared schema.
SELECT
    file_name, id, generate_subscripts(documents, 1) AS document_no, unnest(documents) AS document
FROM ${json_files}
