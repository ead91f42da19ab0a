WITH islands AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY id, team, bowler ORDER BY over_no, ball)
        - row_number() OVER (PARTITION BY id, team, bowler, credited ORDER BY over_no, ball)
            AS island
    FROM ${distinct_balls}
    WHERE bowler IS NOT NULL
)
SELECT
    id, team, min([over_no, ball])[1] AS over_no, min([over_no, ball])[2] AS ball, bowler,
    count(*) AS wickets, count(*) >= 3 AS hat_trick
FROM islands
WHERE credited
GROUP BY id, team, bowler, island
HAVING count(*) > 1
