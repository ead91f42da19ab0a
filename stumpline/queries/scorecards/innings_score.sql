SELECT
    id, team, format('{}-{}', runs, wickets) AS sc_wicket, over_status,
    format('{}({})', sc_wicket, over_status) AS score
FROM ${innings_totals}
JOIN ${overs_status} USING (id, team)
