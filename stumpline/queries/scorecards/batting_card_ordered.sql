SELECT card.*, batter_order
FROM ${batting_card} card
LEFT JOIN ${batting_order} USING (id, team, batter)
