SELECT
    id, match_date AS meta_date, info.event.name, info.event.stage, info.event.match_number,
    info.event."group" AS group_name
FROM match_headers
