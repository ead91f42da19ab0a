SELECT figures.*, bowler_order
FROM ${bowling_score} figures
LEFT JOIN ${bowling_order} USING (id, team, bowler)
