SELECT year, event_name, team1, team2, min(id) AS id, count(DISTINCT id) AS n_matches
FROM ${list_matches}
GROUP BY ALL
