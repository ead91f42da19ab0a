"""A synthetic match covering scorecard edge cases. It is not intended to be a legal game."""

from itertools import groupby

# innings, over, batter, non-striker, bowler, runs off the bat, extras, (kind, player out, fielders)
_BALLS = [
    (0, 0, "r1", "r2", "b5", 4, {}, None),
    (0, 0, "r1", "r2", "b5", 0, {"wides": 1}, None),
    (0, 0, "r1", "r2", "b5", 1, {}, None),
    (0, 0, "r2", "r1", "b5", 0, {"legbyes": 1}, None),
    (0, 0, "r1", "r2", "b5", 6, {}, None),
    (0, 0, "r1", "r2", "b5", 0, {}, ("caught", "r1", ["b2"])),
    (0, 0, "r3", "r2", "b5", 0, {"byes": 2}, None),
    (0, 1, "r2", "r3", "b4", 2, {"noballs": 1}, None),
    (0, 1, "r2", "r3", "b4", 0, {}, ("hit wicket", "r2", [])),
    (0, 1, "r4", "r3", "b4", 0, {}, ("run out", "r3", ["b1", "b3"])),
    (0, 1, "r4", "r5", "b4", 1, {}, ("run out", "r5", ["b1"])),
    (1, 19, "b1", "b2", "r6", 0, {"wides": 1}, ("stumped", "b1", ["r1"])),
    (1, 19, "b3", "b2", "r6", 4, {}, None),
    (1, 19, "b3", "b2", "r6", 0, {}, ("caught", "b3", [])),
    (1, 19, "b4", "b2", "r6", 0, {}, ("retired hurt", "b4", [])),
    (1, 19, "b5", "b2", "r6", 0, {}, ("lbw", "b5", [])),
    (1, 19, "b4", "b2", "r6", 0, {}, ("bowled", "b4", [])),
    (2, 0, "b2", "b1", "r6", 6, {}, None),
]


def _delivery(batter, non_striker, bowler, batter_runs, extras, wicket):
    extra_runs = sum(extras.values())
    runs = {
        "batter": batter_runs,
        "extras": extra_runs,
        "total": batter_runs + extra_runs,
    }
    delivery = {
        "batter": batter,
        "non_striker": non_striker,
        "bowler": bowler,
        "runs": runs,
    }
    if extras:
        delivery["extras"] = extras
    if wicket:
        kind, player_out, fielder_names = wicket
        fielders = [{"name": name} for name in fielder_names]
        delivery["wickets"] = [
            {"kind": kind, "player_out": player_out, "fielders": fielders}
        ]
    return delivery


def golden_document(winner="Reds"):
    innings = [{"team": team, "overs": []} for team in ("Reds", "Blues", "Blues")]
    for (innings_no, over), balls in groupby(_BALLS, key=lambda ball: ball[:2]):
        deliveries = [_delivery(*ball[2:]) for ball in balls]
        innings[innings_no]["overs"].append({"over": over, "deliveries": deliveries})
    info = {
        "dates": ["2020-12-31"],
        "event": {"name": "Governor's Trophy"},
        "teams": ["Reds", "Blues"],
        "players": {
            "Reds": ["r1", "r2", "r3", "r4", "r5", "r6"],
            "Blues": ["b1", "b2", "b3", "b4", "b5"],
        },
        "toss": {"winner": "Blues", "decision": "field"},
        "outcome": {"winner": winner, "by": {"runs": 14}},
    }
    return {"meta": {"created": "2021-07-15"}, "info": info, "innings": innings}
