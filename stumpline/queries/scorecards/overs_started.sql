SELECT id, team, runs, wickets, max_over + 1 AS overs FROM ${innings_totals}
