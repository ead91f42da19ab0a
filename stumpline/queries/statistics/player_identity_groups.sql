WITH RECURSIVE spellings AS (SELECT DISTINCT name, person_id FROM ${registry_entries}),
chained AS (
    SELECT person_id, person_id AS reached FROM spellings
    UNION
    SELECT chained.person_id, namesake.person_id
    FROM chained
    JOIN spellings own ON own.person_id = chained.reached
    JOIN spellings namesake ON namesake.name = own.name
)
SELECT
    chained.person_id, min(reached) AS group_id, count(DISTINCT reached) AS n_persons,
    count(DISTINCT name) AS n_names
FROM chained
JOIN spellings ON spellings.person_id = reached
GROUP BY ALL
