WITH ball_log AS (SELECT * REPLACE (NULL AS meta_date) FROM ${standing_deliveries})
SELECT * EXCLUDE (meta_date) FROM ${batting_score}
