WITH outs AS (
    SELECT *, [fielder.name FOR fielder IN wickets[1].fielders] AS helpers
    FROM ball_log
    WHERE wickets IS NOT NULL
)
SELECT
    id, meta_date, team, wickets_kind, wickets_player_out, bowler,
    CASE wickets_kind
        WHEN 'caught' THEN format('c {} b {}', helpers[1], bowler)
        WHEN 'bowled' THEN format('b {}', bowler)
        WHEN 'lbw' THEN format('lbw {}', bowler)
        WHEN 'caught and bowled' THEN format('c&b {}', bowler)
        WHEN 'hit wicket' THEN format('hit wicket b {}', bowler)
        WHEN 'stumped' THEN format('st {} b {}', helpers[1], bowler)
        WHEN 'run out' THEN
            CASE coalesce(len(helpers), 0)
                WHEN 0 THEN wickets_kind
                WHEN 1 THEN format('run out ({})', helpers[1])
                ELSE format('run out ({},{})', helpers[1], helpers[2])
            END
        ELSE wickets_kind
    END AS status
FROM outs
