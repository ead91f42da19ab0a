-- Every value that the declared schema reaches, with the kind declared for it: null if none.
WITH RECURSIVE nodes AS (
    SELECT
        file_name, document_no, []::VARCHAR[] AS keys, document AS node,
        ${declared_shape}::JSON AS shape, 'OBJECT' AS declared
    FROM ${json_documents}
    UNION ALL
    SELECT
        file_name, document_no,
        if(declared = 'ARRAY', keys, list_append(keys, child.key)),
        child.value,
        CASE
            WHEN declared = 'ARRAY' THEN shape -> 0
            WHEN shape = '"MAP(VARCHAR, BIGINT)"' THEN '"BIGINT"'::JSON
            WHEN shape = '"MAP(VARCHAR, VARCHAR)"' THEN '"VARCHAR"'::JSON
            WHEN shape = '"MAP(VARCHAR, VARCHAR[])"' THEN '["VARCHAR"]'::JSON
            WHEN shape = '"MAP(VARCHAR, MAP(VARCHAR, VARCHAR))"'
                THEN '"MAP(VARCHAR, VARCHAR)"'::JSON
            ELSE (shape::MAP(VARCHAR, JSON))[child.key]
        END AS child_shape,
        CASE
            WHEN json_type(child_shape) <> 'VARCHAR' THEN json_type(child_shape)
            WHEN child_shape LIKE '"MAP%' THEN 'OBJECT'
            ELSE child_shape ->> '$'
        END
    FROM (
        SELECT * EXCLUDE (node), unnest(if(
            declared = 'ARRAY',
            [{key: '', value: element} FOR element IN json_extract(node, '$[*]')],
            map_entries(try_cast(node AS MAP(VARCHAR, JSON)))
        )) AS child
        FROM nodes
        WHERE declared IN ('OBJECT', 'ARRAY') AND json_type(node) = declared
    )
)
SELECT file_name, document_no, keys, declared, coalesce(json_type(node), 'NULL') AS kind FROM nodes
