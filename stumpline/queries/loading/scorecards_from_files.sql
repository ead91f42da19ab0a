WITH match_docs AS MATERIALIZED (${accepted_documents}),
match_headers AS (${document_headers}),
ball_log AS (SELECT * FROM ${deliveries} WHERE team IS NOT NULL AND over_no IS NOT NULL)
SELECT * FROM ${match_scorecard}
