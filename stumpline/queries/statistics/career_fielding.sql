WITH credits AS (
    SELECT id, wickets_kind, unnest(CASE
        WHEN wickets_kind IN ('caught', 'stumped') THEN [wickets[1].fielders[1].name]
        WHEN wickets_kind = 'caught and bowled' THEN [bowler]
        WHEN wickets_kind = 'run out' THEN list_distinct([f.name FOR f IN wickets[1].fielders])
    END) AS fielder
    FROM ${distinct_balls}
)
SELECT
    fielder,
    count(*) FILTER (wickets_kind LIKE 'caught%') AS catches,
    count(*) FILTER (wickets_kind = 'stumped') AS stumpings,
    count(*) FILTER (wickets_kind = 'run out') AS run_outs,
    count(DISTINCT id) AS matches
FROM credits
WHERE fielder IS NOT NULL
GROUP BY ALL
