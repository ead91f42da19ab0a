SELECT
    id, team, bowler_order, bowler, overs, runs::VARCHAR AS runs,
    coalesce(wd, 0)::VARCHAR AS wd, coalesce(nb, 0)::VARCHAR AS nb, w
FROM ${bowling_card_ordered}
