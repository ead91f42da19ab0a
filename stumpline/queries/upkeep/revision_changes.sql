WITH staged AS MATERIALIZED (FROM ${accepted_documents} SEMI JOIN match_docs USING (id)),
versions AS (
    SELECT *, false AS is_new FROM ${deliveries} WHERE id IN (SELECT id FROM staged)
    UNION ALL
    SELECT *, true FROM (WITH match_docs AS (FROM staged) SELECT * FROM ${deliveries})
),
cells AS (
    SELECT id, team, over_no, ball, is_new, total, field, place, (to_json(versions) -> field)::VARCHAR AS value
    FROM versions, unnest([
        'batter', 'bowler', 'non_striker', 'batter_runs', 'extras', 'total', 'wickets',
        'wickets_kind', 'wickets_player_out', 'legbyes', 'noballs', 'wides'
    ]) WITH ORDINALITY AS compared(field, place)
),
marked AS (
    SELECT *, count(DISTINCT is_new) OVER (PARTITION BY id, team, over_no, ball, field, value) AS sides
    FROM cells
)
SELECT
    id, team, over_no, ball,
    CASE WHEN bool_and(is_new) THEN 'added' WHEN bool_or(is_new) THEN 'changed' ELSE 'removed' END
        AS change,
    [cell.field FOR cell IN list_sort(list(DISTINCT {'place': place, 'field': field}) FILTER (sides = 1))]
        AS fields,
    max(total) FILTER (NOT is_new) AS old_total,
    max(total) FILTER (is_new) AS new_total
FROM marked
GROUP BY id, team, over_no, ball
HAVING bool_or(sides = 1)
