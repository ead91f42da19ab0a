SELECT DISTINCT id, team FROM ball_log
