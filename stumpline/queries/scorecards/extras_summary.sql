WITH sums AS (
    SELECT id, team, coalesce(sum(COLUMNS('legbyes|noballs|wides')), 0) FROM ball_log GROUP BY ALL
)
SELECT
    id, team,
    format('{} ( {} LB,{} NB,{} WD)', legbyes + noballs + wides, legbyes, noballs, wides) AS extras
FROM sums
