WITH match_docs AS MATERIALIZED (${accepted_documents}),
match_headers AS (${document_headers}),
ball_log AS (SELECT * FROM ${deliveries} WHERE team IS NOT NULL AND over_no IS NOT NULL)
SELECT
    year, event_name, team1, team2, n_matches, id, team, innings_no, result_by, toss_text,
    score, batting, extras, bowling, did_not_bat, fall_of_wickets
FROM ${select_match}
JOIN (SELECT id, result_by FROM ${match_result}) USING (id)
JOIN (SELECT id, toss_text FROM ${toss_summary}) USING (id)
LEFT JOIN (SELECT * EXCLUDE (result_by, toss_text) FROM ${match_scorecard}) USING (id)
