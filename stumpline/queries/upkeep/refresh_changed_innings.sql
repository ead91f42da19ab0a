WITH counted AS (
    SELECT id, team, total, wickets, false AS is_new FROM ${distinct_balls}
    UNION ALL
    SELECT id, team, total, wickets, true FROM ${merged_deliveries}
)
SELECT
    id, team,
    coalesce(sum(total) FILTER (NOT is_new), 0)::BIGINT AS old_runs,
    coalesce(sum(total) FILTER (is_new), 0)::BIGINT AS new_runs,
    count(wickets) FILTER (NOT is_new) AS old_wickets,
    count(wickets) FILTER (is_new) AS new_wickets
FROM counted
SEMI JOIN (SELECT id, team FROM ball_log INTERSECT SELECT id, team FROM ball_feed) USING (id, team)
GROUP BY ALL
