WITH feats AS (
    SELECT id, 'runs' AS category, batter AS player, off_bat AS gained FROM ${distinct_balls}
    UNION ALL
    SELECT id, 'wickets', bowler, credited::INT FROM ${distinct_balls}
)
SELECT
    year, event_name, category, player, sum(gained)::BIGINT AS amount,
    rank() OVER (PARTITION BY year, event_name, category ORDER BY amount DESC) AS place
FROM feats
JOIN ${distinct_headers} USING (id)
WHERE year IS NOT NULL AND event_name IS NOT NULL AND player IS NOT NULL
GROUP BY year, event_name, category, player
HAVING amount > 0
QUALIFY place <= 5
