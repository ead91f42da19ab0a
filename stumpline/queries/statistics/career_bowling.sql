WITH overs AS (
    SELECT
        bowler, id, team, over_no, count(*) FILTER (legal) AS b, sum(runs) AS r,
        count(*) FILTER (credited) AS w
    FROM ${distinct_balls}
    WHERE bowler IS NOT NULL
    GROUP BY ALL
),
innings AS (
    SELECT
        bowler, id, team, sum(b) AS b, sum(r) AS r, sum(w) AS w,
        count(*) FILTER (b >= 6 AND r = 0) AS m
    FROM overs
    GROUP BY ALL
)
SELECT
    bowler, count(*) AS innings, sum(b)::BIGINT AS balls, sum(r)::BIGINT AS runs,
    sum(w)::BIGINT AS wickets, sum(m)::BIGINT AS maidens, max(w)::BIGINT AS best_wickets,
    first(r ORDER BY w DESC, r)::BIGINT AS best_runs,
    6 * runs / nullif(balls, 0) AS economy, runs / nullif(wickets, 0) AS average
FROM innings
GROUP BY bowler
