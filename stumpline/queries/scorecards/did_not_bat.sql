SELECT id, team, coalesce(string_agg(player_name, ',' ORDER BY squad_pos), '') AS player_list
FROM ${squad}
ANTI JOIN (SELECT id, team, batter AS player_name FROM ball_log) USING (id, team, player_name)
GROUP BY ALL
