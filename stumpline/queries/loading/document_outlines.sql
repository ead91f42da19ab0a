-- Each row of match_docs with the totals of the deliveries of all its innings as a list.
SELECT
    *,
    coalesce([
        delivery.runs.total
        FOR delivery IN flatten([o.deliveries FOR o IN flatten([i.overs FOR i IN innings])])
    ], []) AS totals
FROM match_docs
