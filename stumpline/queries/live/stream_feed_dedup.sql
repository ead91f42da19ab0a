SELECT msg_id, id, team, over_no, ball, voided, total, late FROM ${distinct_messages}
