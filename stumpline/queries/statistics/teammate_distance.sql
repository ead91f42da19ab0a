WITH RECURSIVE listed AS (
    SELECT DISTINCT id, team, player_name AS player FROM ${squad} WHERE player_name IS NOT NULL
),
caps AS (SELECT player, count(DISTINCT id) AS matches FROM listed GROUP BY ALL),
teammates AS (
    SELECT DISTINCT one.player, other.player AS mate
    FROM listed one
    JOIN listed other USING (id, team)
),
reached (player, distance) USING KEY (player) AS (
    (SELECT player, 0 FROM caps ORDER BY matches DESC, player LIMIT 1)
    UNION ALL
    SELECT DISTINCT mate, distance + 1
    FROM reached
    JOIN teammates USING (player)
    WHERE mate NOT IN (SELECT player FROM recurring.reached)
)
SELECT player, matches, distance FROM caps LEFT JOIN reached USING (player)
