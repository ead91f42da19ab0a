SELECT
    team AS team_a,
    opponent AS team_b,
    count(*) AS matches,
    count(*) FILTER (winner = team) AS wins_a,
    count(*) FILTER (winner = opponent) AS wins_b,
    matches - wins_a - wins_b AS undecided,
    last(id ORDER BY real_date, id) FILTER (real_date IS NOT NULL) AS last_id,
    max(real_date) AS last_date
FROM ${match_sides}
WHERE team < opponent
GROUP BY team, opponent
