SELECT id, match_date AS meta_date, info.toss.decision, info.toss.winner FROM match_headers
