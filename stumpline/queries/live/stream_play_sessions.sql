WITH gaps AS (
    SELECT
        id, epoch_us(bowled_at) AS micros,
        micros - lag(micros) OVER (PARTITION BY id ORDER BY micros) AS gap
    FROM ${distinct_messages}
    WHERE bowled_at IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 600000000) OVER (PARTITION BY id ORDER BY micros) AS session
    FROM gaps
)
SELECT
    id, make_timestamp(min(micros)) AS started_at, make_timestamp(max(micros)) AS ended_at,
    count(*) AS messages
FROM numbered
GROUP BY id, session
