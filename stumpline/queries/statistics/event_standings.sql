WITH innings AS (
    SELECT id, team, sum(runs) AS runs, count(*) FILTER (legal) AS balls
    FROM ${distinct_balls}
    GROUP BY ALL
)
SELECT
    year, event_name, side.team, count(*) AS played,
    count(*) FILTER (winner = side.team) AS won,
    count(*) FILTER (winner = opponent) AS lost,
    played + won - lost AS points,
    rank() OVER (PARTITION BY year, event_name ORDER BY points DESC) AS place,
    6 * sum(own.runs) / nullif(sum(own.balls), 0)
    - 6 * sum(other.runs) / nullif(sum(other.balls), 0) AS net_run_rate
FROM ${match_sides} side
LEFT JOIN innings own ON own.id = side.id AND own.team = side.team
LEFT JOIN innings other ON other.id = side.id AND other.team = opponent
WHERE year IS NOT NULL AND event_name IS NOT NULL
GROUP BY year, event_name, side.team
