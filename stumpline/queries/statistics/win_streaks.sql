WITH histories AS (
    SELECT
        team,
        list(id ORDER BY real_date, id) AS ids,
        string_agg(if(winner = team, 'W', '-'), '' ORDER BY real_date, id) AS results
    FROM ${match_sides}
    WHERE real_date IS NOT NULL
    GROUP BY ALL
),
runs AS (SELECT *, nullif(list_max(string_split(results, '-')), '') AS best FROM histories)
SELECT
    team,
    len(ids) AS matches,
    coalesce(len(best), 0) AS longest,
    ids[strpos(results, best)] AS first_id,
    ids[strpos(results, best) + len(best) - 1] AS last_id,
    len(string_split(results, '-')[-1]) AS current_run
FROM runs
