SELECT
    id, meta_date, winner, decision,
    'Toss: ' || winner || ',elected ' || decision || ' first' AS toss_text
FROM ${match_toss}
