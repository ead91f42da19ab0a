WITH squads AS (SELECT DISTINCT id, team, player_name AS player FROM ${squad} WHERE player IS NOT NULL),
balls AS (
    SELECT *, CASE wickets_kind
        WHEN 'caught' THEN wickets[1].fielders[1].name WHEN 'caught and bowled' THEN bowler
    END AS catcher
    FROM ${distinct_balls}
),
roles AS (
    SELECT
        squads.*, off_bat, faced, legal, runs AS all_runs, credited,
        balls.team = squads.team AND batter = player AS bats,
        balls.team != squads.team AND bowler = player AS bowls,
        balls.team != squads.team AND catcher = player AS holds
    FROM squads LEFT JOIN balls ON balls.id = squads.id
),
figures AS (
    SELECT
        id, team, player,
        coalesce(sum(off_bat) FILTER (bats), 0)::BIGINT AS runs,
        count(*) FILTER (bats AND faced) AS balls_faced,
        count(*) FILTER (bowls AND legal) AS balls_bowled,
        coalesce(sum(all_runs) FILTER (bowls), 0)::BIGINT AS conceded,
        count(*) FILTER (bowls AND credited) AS wickets,
        count(*) FILTER (holds) AS catches
    FROM roles
    GROUP BY ALL
)
SELECT
    id, team, player, info.registry['people'][player] AS person_id,
    runs, balls_faced, balls_bowled, conceded, wickets, catches,
    info.outcome.winner = team AS won,
    coalesce(list_contains(info.player_of_match, player), false) AS awarded
FROM figures JOIN ${distinct_headers} USING (id)
