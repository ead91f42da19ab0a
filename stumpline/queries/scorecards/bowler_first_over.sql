SELECT id, team, bowler, min(over_no) AS min_over_no FROM ball_log GROUP BY ALL ORDER BY team
