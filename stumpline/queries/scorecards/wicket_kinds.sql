SELECT DISTINCT wickets_kind FROM ball_log
