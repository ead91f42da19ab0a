WITH match_docs AS (${staged_documents})
SELECT id, team, count(*) AS deliveries, sum(total)::BIGINT AS runs, count(wickets) AS wickets
FROM ${deliveries}
GROUP BY ALL
