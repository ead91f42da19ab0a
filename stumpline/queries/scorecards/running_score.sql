SELECT
    id, team, over_no, ball, total, wickets_player_out,
    if(wickets_player_out IS NULL, NULL, format('{}.{}', over_no, ball)) AS w_ov,
    if(w_ov IS NULL, 0, count(DISTINCT w_ov) OVER so_far) AS wicket_no,
    (sum(total) OVER so_far)::BIGINT AS sum_ball
FROM ball_log
WINDOW so_far AS (PARTITION BY id, team ORDER BY over_no, ball)
