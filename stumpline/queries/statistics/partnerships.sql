WITH numbered AS (
    SELECT *, 1 + count(wickets_player_out) OVER (
        PARTITION BY id, team ORDER BY over_no, ball
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS stand
    FROM ${distinct_balls}
)
SELECT
    id, team, stand,
    first(least(batter, non_striker) ORDER BY over_no, ball) AS player1,
    first(greatest(batter, non_striker) ORDER BY over_no, ball) AS player2,
    sum(runs)::BIGINT AS runs,
    count(*) FILTER (faced) AS balls,
    count(wickets_player_out) > 0 AS broken
FROM numbered
GROUP BY ALL
