WITH picked AS (
    SELECT
        id,
        [
            if(json_type(field) IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE'), field ->> '$', NULL)
            FOR field IN json_extract(
                document, ['$.meta.data_version', '$.meta.revision', '$.info.overs']
            )
        ] AS texts,
        [
            list_sum([runs::BIGINT FOR runs IN found IF json_type(runs) LIKE '%BIGINT'])
            FOR found IN [
                json_extract(document, '$.innings[*].overs[*].deliveries[*].extras.byes'),
                json_extract(document, '$.innings[*].overs[*].deliveries[*].extras.penalty')
            ]
        ] AS sums
    FROM ${json_documents}
)
SELECT
    id, texts[1] AS data_version, texts[2] AS revision, texts[3] AS overs,
    coalesce(sums[1], 0)::BIGINT AS byes, coalesce(sums[2], 0)::BIGINT AS penalty
FROM picked
