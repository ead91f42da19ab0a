SELECT
    id,
    meta_date,
    won_by[1].unit AS type,
    CASE won_by[1].unit
        WHEN 'wickets' THEN format('{} Won by {} wickets', winner, won_by[1].margin)
        WHEN 'runs' THEN format('{} won by {} runs', winner, won_by[1].margin)
        ELSE if(
            len(won_by) > 0,
            result,
            coalesce(
                format('match {} and {} Eliminated from tournament', result, eliminator),
                format('match {} and in bowl out {} won', result, bowl_out),
                result
            )
        )
    END AS result_by
FROM ${match_outcome}
