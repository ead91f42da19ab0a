SELECT *
FROM ${distinct_messages}
QUALIFY msg_id = max(msg_id) OVER (PARTITION BY id, team, over_no, ball) AND NOT voided
