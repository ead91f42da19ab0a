WITH entries AS (
    SELECT *, format('{}-{} ({},{})', sum_ball, wicket_no, wickets_player_out, w_ov) AS entry
    FROM ${running_score}
    WHERE wicket_no > 0
)
SELECT id, team, coalesce(string_agg(entry, ',' ORDER BY over_no, ball, entry), '') AS result
FROM entries
GROUP BY ALL
