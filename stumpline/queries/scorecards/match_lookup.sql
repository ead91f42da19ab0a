SELECT * FROM ball_log WHERE [id, team] = (SELECT min([id, team]) FROM ball_log)
