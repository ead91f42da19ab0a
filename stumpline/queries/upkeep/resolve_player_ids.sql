WITH used AS (SELECT DISTINCT id, unnest([batter, bowler, non_striker]) AS name FROM ball_log),
found AS (
    SELECT
        used.id,
        used.name,
        min(person_id) FILTER (listed.name = used.name) AS exact_id,
        if(count(DISTINCT person_id) = 1, min(person_id), NULL) AS folded_id
    FROM used
    LEFT JOIN ${registry_entries} listed
        ON listed.id = used.id
        AND trim(lower(nfc_normalize(listed.name)), ' ')
            = trim(lower(nfc_normalize(used.name)), ' ')
    WHERE used.name IS NOT NULL
    GROUP BY ALL
)
SELECT
    id,
    name,
    coalesce(exact_id, folded_id) AS person_id,
    if(exact_id IS NOT NULL, 'exact', if(folded_id IS NOT NULL, 'folded', 'unresolved')) AS how
FROM found
