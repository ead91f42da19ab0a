WITH match_docs AS (${staged_documents})
SELECT
    id, meta.created, info.season, info.teams[1] AS team1, info.teams[2] AS team2,
    coalesce(len(innings), 0) AS n_innings, len(totals) AS n_deliveries
FROM ${document_outlines}
