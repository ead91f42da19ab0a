-- The strike rate is rounded in whole numbers, because DuckDB divides decimals as doubles.
SELECT
    id, meta_date, team, batter,
    sum(batter_runs)::BIGINT AS runs,
    count(*) FILTER (wides IS NULL) AS bowl,
    count(*) FILTER (batter_runs = 4) AS fours,
    count(*) FILTER (batter_runs = 6) AS sixes,
    if(bowl = 0, 0, sign(runs) * ((20000 * abs(runs) + bowl) // (2 * bowl)) * 0.01)::DECIMAL(10, 2)
        AS sr
FROM ball_log
GROUP BY id, meta_date, team, batter
