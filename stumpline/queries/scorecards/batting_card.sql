SELECT figures.*, status
FROM ${batting_score} figures
LEFT JOIN (SELECT id, wickets_player_out AS batter, status FROM ${dismissals}) USING (id, batter)
