SELECT year, event_name, id, team1, team2
FROM ${dated_headers}
WHERE year IS NOT NULL AND event_name IS NOT NULL
