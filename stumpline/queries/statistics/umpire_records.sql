SELECT
    umpire,
    count(DISTINCT id) AS matches,
    count(*) FILTER (credited) AS wickets,
    count(*) FILTER (wickets_kind = 'lbw') AS lbws,
    lbws / nullif(count(*) FILTER (credited), 0) AS lbw_share
FROM (SELECT DISTINCT id, unnest(info.officials.umpires) AS umpire FROM match_headers)
LEFT JOIN ${distinct_balls} USING (id)
WHERE umpire IS NOT NULL
GROUP BY umpire
