-- Each match between two different named teams, from both sides.
SELECT
    id, real_date, year, event_name, info.outcome.winner,
    unnest([team1, team2]) AS team, unnest([team2, team1]) AS opponent
FROM ${distinct_headers}
WHERE team1 <> team2
