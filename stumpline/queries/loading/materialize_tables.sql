WITH match_docs AS MATERIALIZED (${accepted_documents}), ball_log AS (${deliveries})
SELECT
    unnest([
        'raw_matches', 'raw_info', 'raw_innings', 'staged_info', 'match_event', 'match_officials',
        'match_outcome', 'match_players', 'match_toss', 'match_info'
    ]) AS table_name,
    count(*) AS row_count,
    count(DISTINCT id) AS n_ids
FROM match_docs
UNION ALL SELECT 'deliveries', count(*), count(DISTINCT id) FROM ball_log
UNION ALL SELECT 'batting_score', count(*), count(DISTINCT id) FROM ${batting_score}
UNION ALL SELECT 'bowling_score', count(*), count(DISTINCT id) FROM ${bowling_score}
UNION ALL SELECT 'dismissals', count(*), count(DISTINCT id) FROM ${dismissals}
