SELECT id, team, score FROM ${innings_score}
