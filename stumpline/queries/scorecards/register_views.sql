SELECT 'squad' AS view_name, count(*) AS row_count, count(DISTINCT id) AS n_ids FROM ${squad}
UNION ALL SELECT 'match_result', count(*), count(DISTINCT id) FROM ${match_result}
UNION ALL SELECT 'batting_card', count(*), count(DISTINCT id) FROM ${batting_card}
UNION ALL SELECT 'batting_order', count(*), count(DISTINCT id) FROM ${batting_order}
UNION ALL SELECT 'batting_card_ordered', count(*), count(DISTINCT id) FROM ${batting_card_ordered}
UNION ALL SELECT 'bowling_order', count(*), count(DISTINCT id) FROM ${bowling_order}
UNION ALL SELECT 'bowling_card_ordered', count(*), count(DISTINCT id) FROM ${bowling_card_ordered}
UNION ALL SELECT 'overs_status', count(*), count(DISTINCT id) FROM ${overs_status}
UNION ALL SELECT 'innings_score', count(*), count(DISTINCT id) FROM ${innings_score}
UNION ALL SELECT 'fall_of_wickets', count(*), count(DISTINCT id) FROM ${fall_of_wickets}
UNION ALL SELECT 'did_not_bat', count(*), count(DISTINCT id) FROM ${did_not_bat}
UNION ALL SELECT 'extras_summary', count(*), count(DISTINCT id) FROM ${extras_summary}
