SELECT
    msg_id, id, team, over_no, ball, row_number() OVER versions AS version, voided, total,
    lead(msg_id) OVER versions AS next_msg_id,
    worth - lag(worth, 1, 0) OVER versions AS runs_change
FROM (SELECT *, if(voided, 0, coalesce(total, 0)) AS worth FROM ${distinct_messages})
WINDOW versions AS (PARTITION BY id, team, over_no, ball ORDER BY msg_id)
QUALIFY count(*) OVER (PARTITION BY id, team, over_no, ball) > 1
