SELECT *
FROM ${json_files}
ANTI JOIN (
    SELECT file_name
    FROM ${document_nodes}
    WHERE declared <> 'VARCHAR' AND replace(kind, 'UBIGINT', 'BIGINT') NOT IN ('NULL', declared)
) USING (file_name)
