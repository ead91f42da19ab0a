-- Every header row with its real date, year, event and two teams.
SELECT
    *,
    CASE
        WHEN regexp_full_match(match_date, '\d{4}-\d\d-\d\d')
            AND year(try_cast(match_date AS DATE)) > 0
        THEN match_date
    END AS real_date,
    left(real_date, 4)::INT AS year,
    info.event.name AS event_name,
    info.teams[1] AS team1,
    info.teams[2] AS team2
FROM match_headers
