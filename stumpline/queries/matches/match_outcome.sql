SELECT
    id,
    match_date AS meta_date,
    info.outcome.method,
    info.outcome.result,
    list_sort([{unit: e.key, margin: e.value} FOR e IN map_entries(info.outcome."by")]) AS won_by,
    info.outcome.bowl_out,
    info.outcome.eliminator,
    info.outcome.winner
FROM match_headers
