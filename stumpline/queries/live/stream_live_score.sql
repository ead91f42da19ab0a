WITH ball_log AS (${standing_deliveries})
SELECT
    id, team, count(*) AS deliveries, coalesce(sum(total), 0)::BIGINT AS runs,
    count(wickets) AS wickets, over_status,
    format('{}-{}({})', runs, count(wickets), over_status) AS score
FROM ball_log
JOIN ${overs_status} USING (id, team)
GROUP BY id, team, over_status
