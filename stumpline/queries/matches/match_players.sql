SELECT
    id,
    match_date AS meta_date,
    list_sort([{team: e.key, names: e.value} FOR e IN map_entries(info.players)]) AS players,
    list_sort(flatten([
        [{section: s.key, name: p.key, person_id: p.value} FOR p IN map_entries(s.value)]
        FOR s IN map_entries(info.registry)
    ])) AS registry
FROM match_headers
