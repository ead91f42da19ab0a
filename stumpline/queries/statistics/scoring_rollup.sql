WITH phased AS (
    SELECT
        b.*, info.gender, year,
        if(over_no < 6, 'powerplay', if(over_no < 15, 'middle', 'death')) AS phase
    FROM ${distinct_balls} b
    LEFT JOIN ${distinct_headers} USING (id)
)
SELECT
    (3 - grouping(gender) - grouping(year) - grouping(phase))::INT AS level,
    gender, year, phase,
    count(*) FILTER (legal) AS balls,
    sum(phased.runs)::BIGINT AS runs,
    count(wickets) AS wickets,
    count(*) FILTER (off_bat IN (4, 6)) AS boundaries,
    6 * sum(phased.runs) / nullif(balls, 0) AS run_rate
FROM phased
GROUP BY ROLLUP (gender, year, phase)
HAVING count(*) > 0
