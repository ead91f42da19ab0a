WITH batting_cards AS (
    SELECT id, team, list_sort(list(
        struct_pack(batter_order, batter, status, runs, bowl, fours, sixes, sr)
    )) AS batting
    FROM ${batting_display}
    GROUP BY ALL
),
bowling_cards AS (
    SELECT id, team, list_sort(list(
        struct_pack(bowler_order, bowler, overs, runs, wd, nb, w)
    )) AS bowling
    FROM ${bowling_display}
    GROUP BY ALL
)
SELECT
    id, team, innings_no, result_by, toss_text, score, batting, extras, bowling,
    player_list AS did_not_bat, result AS fall_of_wickets
FROM ${innings_order}
JOIN ${innings_score} USING (id, team)
JOIN batting_cards USING (id, team)
JOIN ${extras_summary} USING (id, team)
JOIN bowling_cards USING (id, team)
LEFT JOIN ${did_not_bat} USING (id, team)
LEFT JOIN ${fall_of_wickets} USING (id, team)
LEFT JOIN (SELECT DISTINCT id, result_by FROM ${match_result}) USING (id)
LEFT JOIN (SELECT DISTINCT id, toss_text FROM ${toss_summary}) USING (id)
