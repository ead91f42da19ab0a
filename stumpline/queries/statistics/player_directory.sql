SELECT
    person_id,
    first(name ORDER BY uses DESC, name) AS usual_name,
    list_sort(list(DISTINCT name)) AS names,
    count(DISTINCT id) AS matches,
    min(real_date) AS first_date,
    max(real_date) AS last_date
FROM (SELECT *, count(*) OVER (PARTITION BY person_id, name) AS uses FROM ${registry_entries})
GROUP BY ALL
