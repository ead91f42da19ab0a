SELECT year, event_name, 'team1' AS side, team1 AS team FROM ${list_matches}
UNION
SELECT year, event_name, 'team2', team2 FROM ${list_matches}
