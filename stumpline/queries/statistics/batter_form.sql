WITH innings AS (
    SELECT
        batter, id, team, min(meta_date) AS meta_date, sum(off_bat)::BIGINT AS runs,
        count(*) FILTER (faced) AS balls
    FROM ${distinct_balls}
    WHERE batter IS NOT NULL
        AND regexp_full_match(meta_date, '\d{4}-\d\d-\d\d')
        AND year(try_cast(meta_date AS DATE)) > 0
    GROUP BY ALL
)
SELECT
    *,
    row_number() OVER career AS career_innings,
    (sum(runs) OVER career)::BIGINT AS career_runs,
    (sum(runs) OVER (career ROWS 4 PRECEDING))::BIGINT AS form_runs,
    100 * form_runs / nullif(sum(balls) OVER (career ROWS 4 PRECEDING), 0) AS form_strike_rate
FROM innings
WINDOW career AS (PARTITION BY batter ORDER BY meta_date, id, team)
