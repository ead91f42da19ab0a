WITH batted AS (
    SELECT id, team, count(*) AS batting_rows, coalesce(sum(runs), 0)::BIGINT AS batting_runs
    FROM ${batting_card_ordered}
    GROUP BY ALL
),
bowled AS (
    SELECT
        id, team, count(*) AS bowling_rows, coalesce(sum(runs), 0)::BIGINT AS bowling_runs,
        sum(w)::BIGINT AS bowler_wickets
    FROM ${bowling_card_ordered}
    GROUP BY ALL
)
SELECT
    id, team, sc_wicket, batting_rows, batting_runs, bowling_rows, bowling_runs, bowler_wickets,
    split_part(extras, ' ', 1)::BIGINT AS shown_extras,
    bowling_runs - batting_runs - shown_extras AS unexplained,
    result_by
FROM ${innings_score}
JOIN batted USING (id, team)
JOIN bowled USING (id, team)
JOIN ${extras_summary} USING (id, team)
LEFT JOIN (SELECT DISTINCT id, result_by FROM ${match_result}) USING (id)
