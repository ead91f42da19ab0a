WITH scores AS (
    SELECT
        id,
        info.outcome.winner,
        sum(runs) FILTER (team = info.outcome.winner)::BIGINT AS winner_runs,
        sum(runs) FILTER (team <> info.outcome.winner)::BIGINT AS loser_runs,
        info.outcome."by"['runs'] AS stated_margin
    FROM ${distinct_balls}
    JOIN ${distinct_headers} USING (id)
    WHERE info.outcome.method IS NULL
    GROUP BY ALL
    HAVING count(DISTINCT team) = 2 AND winner_runs IS NOT NULL
)
SELECT
    *,
    CASE
        WHEN winner_runs <= loser_runs THEN 'wrong_winner'
        WHEN stated_margin <> winner_runs - loser_runs THEN 'wrong_margin'
        ELSE 'ok'
    END AS verdict
FROM scores
