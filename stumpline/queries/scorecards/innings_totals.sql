SELECT id, team, sum(total)::BIGINT AS runs, count(wickets) AS wickets, max(over_no) AS max_over
FROM ball_log
GROUP BY ALL
