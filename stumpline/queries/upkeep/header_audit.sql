WITH headers AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY id) AS copies,
        [side FOR side IN [team1, team2] IF side IS NOT NULL] AS sides
    FROM ${dated_headers}
),
first_days AS MATERIALIZED (SELECT id, info.dates[1] AS match_date, info FROM match_headers),
played AS (WITH match_headers AS (FROM first_days) SELECT id, year AS played FROM ${dated_headers}),
judged AS (
    SELECT id, unnest([
        if(copies > 1, 'repeated', NULL),
        if(year IS NULL, 'bad_date', NULL),
        if(year != played, 'misfiled', NULL),
        if(event_name IS NULL, 'no_event', NULL),
        if(len(list_distinct(sides)) < 2, 'bad_teams', NULL),
        if(list_contains(sides, info.toss.winner) AND info.toss.decision IS NOT NULL, NULL, 'bad_toss'),
        if(NOT list_contains(sides, info.outcome.winner), 'bad_winner', NULL),
        if(len([
            names FOR names IN [info.players[side] FOR side IN sides]
            IF len(names) > 0 AND list_unique(names) = len(names)
        ]) < len(sides), 'bad_squad', NULL)
    ]) AS rule
    FROM headers JOIN played USING (id)
)
SELECT * FROM judged WHERE rule IS NOT NULL
UNION SELECT id, 'hidden' FROM ${list_matches} ANTI JOIN ${select_match} USING (id)
UNION SELECT id, 'no_result_text' FROM ${match_result} WHERE result_by IS NULL
