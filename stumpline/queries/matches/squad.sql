SELECT
    id,
    match_date AS meta_date,
    sheet.key AS team,
    generate_subscripts(sheet.value, 1) - 1 AS squad_pos,
    unnest(sheet.value) AS player_name
FROM (SELECT id, match_date, unnest(map_entries(info.players)) AS sheet FROM match_headers)
