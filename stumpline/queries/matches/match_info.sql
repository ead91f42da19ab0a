SELECT
    id, match_date AS meta_date, info.balls_per_over, info.city, info.dates, info.gender,
    info.match_type, info.match_type_number, info.overs, info.player_of_match, info.season,
    info.team_type, info.teams[1] AS team1, info.teams[2] AS team2, info.venue
FROM match_headers
