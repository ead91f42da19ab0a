SELECT
    batter,
    bowler,
    count(DISTINCT id) AS matches,
    count(*) FILTER (faced) AS balls,
    count(*) FILTER (faced AND batter_runs = 0) AS dots,
    sum(off_bat)::BIGINT AS runs,
    count(*) FILTER (off_bat IN (4, 6)) AS boundaries,
    count(*) FILTER (credited AND wickets_player_out = batter) AS outs,
    100 * sum(off_bat) / nullif(balls, 0) AS strike_rate
FROM ${distinct_balls}
WHERE batter IS NOT NULL AND bowler IS NOT NULL
GROUP BY batter, bowler
