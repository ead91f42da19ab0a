SELECT
    id, match_date AS meta_date, team1, team2,
    (SELECT sum(total)::BIGINT FROM ball_log b WHERE b.id = h.id AND team = 'Lamplighter''s XI')
        AS runs
FROM ${distinct_headers} h
WHERE event_name = 'Tidewarden''s Cup' AND 'Lamplighter''s XI' IN (team1, team2)
