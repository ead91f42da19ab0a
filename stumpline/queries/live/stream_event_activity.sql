SELECT
    date_trunc('hour', make_timestamp(epoch_us(bowled_at))) AS window_start,
    event_name,
    count(*) AS messages,
    count(*) FILTER (voided) AS voids,
    count(*) FILTER (late) AS late,
    count(DISTINCT id) AS matches
FROM ${distinct_messages}
LEFT JOIN ${distinct_headers} USING (id)
WHERE bowled_at IS NOT NULL
GROUP BY ALL
