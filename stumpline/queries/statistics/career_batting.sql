WITH innings AS (
    SELECT
        batter, id, team, sum(off_bat) AS scored, count(*) FILTER (faced) AS balls,
        count(*) FILTER (off_bat = 4) AS fours, count(*) FILTER (off_bat = 6) AS sixes
    FROM ${distinct_balls}
    WHERE batter IS NOT NULL
    GROUP BY ALL
),
careers AS (
    SELECT
        batter, count(*) AS innings, sum(scored)::BIGINT AS runs, sum(balls)::BIGINT AS balls,
        sum(fours)::BIGINT AS fours, sum(sixes)::BIGINT AS sixes,
        max(scored)::BIGINT AS high_score, count(*) FILTER (scored >= 50) AS fifties
    FROM innings
    GROUP BY ALL
),
dismissed AS (
    SELECT wickets_player_out AS batter, count(*) AS times
    FROM ${distinct_balls}
    WHERE coalesce(wickets_kind, '') NOT IN ('retired hurt', 'retired not out')
    GROUP BY ALL
)
SELECT
    careers.*,
    coalesce(times, 0) AS outs,
    runs / times AS average,
    100 * runs / nullif(balls, 0) AS strike_rate
FROM careers
LEFT JOIN dismissed USING (batter)
