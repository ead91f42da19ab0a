SELECT id, team, over_no, count(*) AS deliveries FROM ball_log GROUP BY ALL
