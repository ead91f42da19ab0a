WITH counted AS (SELECT *, count(*) AS copies FROM ball_log GROUP BY ALL),
judged AS (
    SELECT b.id, b.team, b.over_no, b.ball, unnest([
        if(b.copies > 1, 'repeated', NULL),
        if(b.batter || b.bowler || b.non_striker IS NULL, 'missing_name', NULL),
        if(b.batter_runs + b.extras + b.total IS NULL, 'missing_runs', NULL),
        if(b.total <> b.batter_runs + b.extras, 'bad_total', NULL),
        if(b.ball > 0 AND before.id IS NULL, 'gap', NULL),
        if(h.id IS NULL, 'no_header', NULL),
        if(NOT list_contains(h.info.players[b.team], b.batter), 'not_in_squad', NULL)
    ]) AS rule
    FROM counted b
    LEFT JOIN counted before
        ON (before.id, before.team, before.over_no) = (b.id, b.team, b.over_no)
        AND before.ball = b.ball - 1
    LEFT JOIN ${distinct_headers} h ON h.id = b.id
)
SELECT * FROM judged WHERE rule IS NOT NULL
