SELECT
    id, team, batter_order, batter, coalesce(status, 'Not Out') AS status, runs::VARCHAR AS runs,
    bowl, fours, sixes, sr
FROM ${batting_card_ordered}
