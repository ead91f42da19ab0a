SELECT id, real_date, entry.key AS name, entry.value AS person_id
FROM (SELECT *, unnest(map_entries(info.registry['people'])) AS entry FROM ${distinct_headers})
WHERE entry.value IS NOT NULL
