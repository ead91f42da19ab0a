-- The stored deliveries with the feed applied. A stored row loses to any message.
SELECT *
FROM (
    SELECT DISTINCT ON (id, team, over_no, ball) *
    FROM (FROM ball_log UNION ALL BY NAME FROM ball_feed)
    ORDER BY msg_id DESC NULLS LAST
)
WHERE voided IS NOT TRUE
