SELECT
    id,
    match_date AS meta_date,
    info.officials.reserve_umpires[1] AS reserve_umpires,
    info.officials.tv_umpires[1] AS tv_umpires,
    info.officials.umpires,
    info.officials.match_referees[1] AS match_referees
FROM match_headers
