SELECT DISTINCT ON (id, team)
    id, team,
    if(over_no = 19 AND ball >= 5, '20', format('{}.{}', over_no, ball + 1)) AS over_status
FROM ball_log
ORDER BY id, team, over_no DESC, ball DESC
