SELECT
    id,
    team,
    CASE
        WHEN winner IS NULL OR decision IS NULL THEN NULL
        WHEN decision = 'bat' THEN if(team = winner, 1, 2)
        ELSE if(team = winner, 2, 1)
    END AS innings_no
FROM ${batting_teams}
LEFT JOIN (SELECT DISTINCT * FROM ${match_toss}) USING (id)
