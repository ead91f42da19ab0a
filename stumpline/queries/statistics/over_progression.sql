WITH course AS (
    SELECT
        id, team, over_no, sum(b.runs)::BIGINT AS runs, count(b.wickets) AS wickets,
        (sum(sum(b.runs)) OVER so_far)::BIGINT AS runs_so_far,
        (sum(count(b.wickets)) OVER so_far)::BIGINT AS wickets_so_far,
        6 * runs_so_far / nullif(sum(count(*) FILTER (legal)) OVER so_far, 0) AS run_rate
    FROM ${distinct_balls} b
    GROUP BY id, team, over_no
    WINDOW so_far AS (PARTITION BY id, team ORDER BY over_no)
),
two_sided AS (SELECT * FROM course QUALIFY count(DISTINCT team) OVER (PARTITION BY id) = 2)
SELECT own.*, own.runs_so_far - other.runs_so_far AS ahead_by
FROM course own
LEFT JOIN two_sided other
    ON other.id = own.id AND other.over_no = own.over_no AND other.team <> own.team
