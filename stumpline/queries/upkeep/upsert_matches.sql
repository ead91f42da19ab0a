WITH staged AS MATERIALIZED (${accepted_documents}),
merged AS (
    SELECT *, if(id IN (SELECT id FROM match_docs), 'updated', 'inserted') AS action FROM staged
    UNION ALL BY NAME
    SELECT *, 'kept' AS action FROM match_docs ANTI JOIN staged USING (id)
)
SELECT
    id, action, meta.created, info.outcome.winner, len(totals) AS n_deliveries,
    coalesce(list_sum(totals), 0)::BIGINT AS runs
FROM (WITH match_docs AS (FROM merged) SELECT * FROM ${document_outlines})
