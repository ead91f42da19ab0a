-- The declared schema, in the notation of DuckDB's json_transform.
'{"meta": {"created": "VARCHAR"},
  "info": {
    "balls_per_over": "BIGINT", "city": "VARCHAR", "dates": ["VARCHAR"],
    "event": {"name": "VARCHAR", "stage": "VARCHAR", "match_number": "VARCHAR", "group": "VARCHAR"},
    "gender": "VARCHAR", "match_type": "VARCHAR", "match_type_number": "VARCHAR",
    "officials": {"reserve_umpires": ["VARCHAR"], "tv_umpires": ["VARCHAR"],
                  "umpires": ["VARCHAR"], "match_referees": ["VARCHAR"]},
    "outcome": {"method": "VARCHAR", "result": "VARCHAR", "by": "MAP(VARCHAR, BIGINT)",
                "bowl_out": "VARCHAR", "eliminator": "VARCHAR", "winner": "VARCHAR"},
    "overs": "BIGINT", "player_of_match": ["VARCHAR"], "players": "MAP(VARCHAR, VARCHAR[])",
    "registry": "MAP(VARCHAR, MAP(VARCHAR, VARCHAR))", "season": "VARCHAR", "team_type": "VARCHAR",
    "teams": ["VARCHAR"], "toss": {"decision": "VARCHAR", "winner": "VARCHAR"}, "venue": "VARCHAR"},
  "innings": [{"team": "VARCHAR", "overs": [{"over": "BIGINT", "deliveries": [{
    "batter": "VARCHAR", "bowler": "VARCHAR", "non_striker": "VARCHAR",
    "runs": {"batter": "BIGINT", "extras": "BIGINT", "total": "BIGINT"},
    "extras": {"legbyes": "BIGINT", "noballs": "BIGINT", "wides": "BIGINT"},
    "wickets": [{"kind": "VARCHAR", "player_out": "VARCHAR", "fielders": [{"name": "VARCHAR"}]}]
  }]}]}]}'
