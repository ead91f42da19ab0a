SELECT
    id, team, over_no, ball, batter, bowler, batter_runs, total, wickets_kind, wickets_player_out,
    msg_id
FROM ${merged_deliveries}
