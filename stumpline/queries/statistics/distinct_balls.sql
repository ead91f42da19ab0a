-- Each delivery once, with null runs as 0.
SELECT DISTINCT
    *,
    coalesce(total, 0) AS runs,
    coalesce(batter_runs, 0) AS off_bat,
    wides IS NULL AS faced,
    wides IS NULL AND noballs IS NULL AS legal
FROM ${credited_balls}
