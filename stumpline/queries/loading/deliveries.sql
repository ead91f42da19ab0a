WITH sides AS (SELECT id, meta.created AS meta_date, unnest(innings[1:2]) AS side FROM match_docs),
overs AS (SELECT id, meta_date, side.team, unnest(side.overs) AS bowled FROM sides),
balls AS (
    SELECT
        id, meta_date, team, bowled."over" AS over_no,
        generate_subscripts(bowled.deliveries, 1) - 1 AS ball, unnest(bowled.deliveries) AS d
    FROM overs
)
SELECT
    id, meta_date, team, over_no, ball, d.batter, d.bowler, d.non_striker,
    d.runs.batter AS batter_runs, d.runs.extras, d.runs.total, d.wickets,
    d.wickets[1].kind AS wickets_kind, d.wickets[1].player_out AS wickets_player_out,
    d.extras.legbyes, d.extras.noballs, d.extras.wides
FROM balls
