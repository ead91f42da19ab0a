SELECT
    id, team, batter,
    dense_rank() OVER (PARTITION BY id, team ORDER BY min([over_no, ball])) AS batter_order
FROM ball_log
GROUP BY id, team, batter
