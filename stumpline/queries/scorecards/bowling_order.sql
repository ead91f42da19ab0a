SELECT *, dense_rank() OVER coming_on AS bowler_order
FROM ${bowler_first_over}
WINDOW coming_on AS (PARTITION BY id, team ORDER BY min_over_no)
