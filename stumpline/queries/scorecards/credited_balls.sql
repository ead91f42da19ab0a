-- Every delivery row, and whether its bowler is credited with a wicket.
SELECT
    *,
    coalesce(wickets_kind IN ('bowled', 'caught', 'stumped', 'caught and bowled', 'lbw'), false)
        AS credited
FROM ball_log
