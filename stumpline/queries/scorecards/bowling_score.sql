SELECT
    id, meta_date, team, bowler,
    count(DISTINCT over_no) AS overs,
    sum(total)::BIGINT AS runs,
    sum(wides)::BIGINT AS wd,
    sum(noballs)::BIGINT AS nb,
    count(*) FILTER (credited) AS w
FROM ${credited_balls}
GROUP BY ALL
