"""Generate synthetic dirty data that satisfies only the tables' key constraints."""

import json
import random

from stumpline.schema import DELIVERY_KEY
from tests.support.rows import message

TEAMS = ["Lamplighter's XI", "Reds", "reds ", "Blues", "Ωmega"]
NAMES = ["A One", "a one ", "B\u00e9 Two", "Be\u0301 Two", "O'Three, Jr", "", "x:y"]
NAMES += ["\U0001d49c", "\uff21", *(f"Player {n}" for n in range(7))]
KINDS = [
    "caught",
    "bowled",
    "lbw",
    "stumped",
    "caught and bowled",
    "run out",
    "run out",
    "Caught",
]
KINDS += ["hit wicket", "retired hurt", "retired not out", "retired out"]
DATES = ["2021-07-15", "2022-02-28", "2023-01-01", "2024-02-29"] * 4
DATES += ["", "2021-02-30", "15/07/2021", "2021-7-15"]
DATES += ["2021-07-15\n", " 2021-07-15", "2021-07-15T10", "0000-01-01"]
RUNS = [0, 0, 0, 1, 1, 1, 2, 4, 4, 6] * 4 + [7, 8, 13, -1, -9, 300]
OVERS = [0, 1, 2, 5, 6, 7, 8, 9, 10, 14, 15, 19, 19, 64, -1, 10**12]

# Synthetic file contents that are deliberately malformed or unusual.
EDGE_CASE_BODIES = [
    None,
    "",
    " \n",
    "[]",
    "{}",
    "null",
    "7",
    "[{}, null]",
    "[{}, 3]",
    "[[{}]]",
    "{} {}",
    "{},{}",
    '{"info": {}} trailing',
    "<html>busy</html>",
    '{"info": {"overs": "twenty"}, "notes": null}',
    '{"info": {"overs": "20"}, "flag": true}',
    '{"info": {"overs": 19.5}, "size": 1.5}',
    '{"info": [], "size": 2}',
    '{"info": {"teams": "Reds"}, "Info": {}}',
    '{"info": {"outcome": {"by": {"runs": "five"}}}, "a.b": 1}',
    '{"info": {"players": {"Reds": {"one": 1}}}}',
    '{"innings": {"team": "Reds", "hidden": 1}}',
    '{"innings": [3, {"overs": [{"deliveries": [{"extras": {"byes": "4", "penalty": 5}}]}]}]}',
    '{"meta": {"created": {"y": [2021, "é"]}, "revision": [1], "data_version": 1.25}}',
    '\n [{"info": {"season": true, "teams": [1, null]}, "meta": null, "innings": null}]\n',
]
EDGE_CASE_FILE_NAMES = [
    "{}.json",
    "_{}.json",
    "{} a+b%20.json",
    "../{}.JSON",
    "{}:é.json.bak",
    "{}.json.gz",
]


class _RandomSampler(random.Random):
    def maybe(self, value, null_probability=0.08):
        return None if self.random() < null_probability else value

    def one(self, values):
        return self.maybe(self.choice(values))

    def some(self, factory, max_size):
        return self.maybe([factory() for _ in range(self.randint(0, max_size))])


def _random_delivery(rng):
    batter = rng.one(NAMES)

    def make_wicket():
        fielders = rng.some(lambda: rng.maybe({"name": rng.one(NAMES)}), 3)
        player_out = batter if rng.random() < 0.7 else rng.one(NAMES)
        return rng.maybe(
            {"kind": rng.one(KINDS), "player_out": player_out, "fielders": fielders}
        )

    batter_runs = rng.choice(RUNS)
    runs = {name: rng.maybe(batter_runs) for name in ("batter", "total")}
    runs["extras"] = rng.one([0] * 9 + [1])
    extras = {
        name: rng.maybe(rng.randint(0, 2), 0.6)
        for name in ("legbyes", "noballs", "wides")
    }
    return {
        "batter": batter,
        "bowler": rng.one(NAMES[3:7]),
        "non_striker": rng.one(NAMES),
        "runs": rng.maybe(runs),
        "extras": rng.maybe(extras | {"byes": rng.one([1, 4])}, 0.75),
        "wickets": rng.maybe(rng.some(make_wicket, 3), 0.6),
    }


def _random_innings(rng, team):
    def make_over():
        deliveries = rng.some(
            lambda: rng.maybe(_random_delivery(rng), 0.02), rng.choice([7, 7, 18])
        )
        return rng.maybe({"over": rng.one(OVERS), "deliveries": deliveries})

    overs = rng.some(make_over, rng.choice([1, 12, 12]))
    return rng.maybe({"team": rng.maybe(team), "overs": overs})


def _random_info(rng, teams):
    winners = teams[:2] * 4 + teams
    invalid_team_lists = [teams, teams[:1], [], [None, teams[0]], teams[:1] * 2]
    margins = [
        {"runs": 3},
        {"wickets": 1},
        {"wickets": 2, "runs": 1},
        {"runs": 5, "innings": 1},
    ]
    outcome = {
        "method": rng.maybe("D/L", 0.9),
        "result": rng.maybe("tie", 0.3),
        "by": rng.one([*margins, {"runs": None}, {}, None]),
        "bowl_out": rng.maybe(teams[0], 0.5),
        "eliminator": rng.maybe(teams[1], 0.5),
        "winner": rng.one(winners),
    }
    people = {
        name: rng.one([f"p{NAMES.index(name) // 2}"] * 100 + ["namesake"])
        for name in rng.sample(NAMES, 6)
    }
    roles = ("umpires", "tv_umpires", "reserve_umpires", "match_referees")
    fields = {
        "teams": rng.choice([teams[:2]] * 8 + invalid_team_lists),
        "event": {"name": rng.one(["Tidewarden's Cup"] * 3 + ["Shield"]), "group": "A"},
        "toss": {
            "winner": rng.one(winners),
            "decision": rng.one(["bat", "field", "Bat"]),
        },
        "outcome": outcome,
        "officials": {role: rng.some(lambda: rng.one(NAMES), 2) for role in roles},
        "players": {team: rng.some(lambda: rng.one(NAMES), 6) for team in teams},
        "registry": {
            "people": rng.maybe(people),
            "grounds": rng.maybe({"Oval": "g1"}, 0.5),
        },
        "dates": rng.some(lambda: rng.one(DATES), 2),
        "gender": rng.choice(["female", "male"]),
        "venue": rng.choice(["Oval", "oval", "Park"]),
        "overs": 20,
    }
    return {name: rng.maybe(value, 0.05) for name, value in fields.items()}


def _random_document(rng):
    teams = rng.sample(TEAMS, 3)
    batting_teams = rng.choice([teams[:2]] * 6 + [teams, teams[:1], teams[:1] * 2, []])
    return {
        "meta": rng.maybe({"created": rng.one(DATES)}),
        "info": rng.maybe(_random_info(rng, teams), 0.04),
        "innings": rng.maybe(
            [_random_innings(rng, team) for team in batting_teams], 0.04
        ),
    }


def _flatten_delivery(delivery):
    runs = delivery["runs"] or {}
    first_wicket = (delivery["wickets"] or [None])[0] or {}
    flattened_fields = {
        "batter_runs": runs.get("batter"),
        "extras": runs.get("extras"),
        "total": runs.get("total"),
        "wickets_kind": first_wicket.get("kind"),
        "wickets_player_out": first_wicket.get("player_out"),
    }
    return delivery | (delivery["extras"] or {}) | flattened_fields


def _flatten_document(rng, match_id, document):
    """Flatten to one row per delivery key. Unlike the production code, this keeps a third team."""
    default_date, rows = rng.one(DATES), {}
    for innings in filter(None, document["innings"] or []):
        for over in filter(None, innings["overs"] or []):
            for ball_index, delivery in enumerate(over["deliveries"] or []):
                key = (match_id, innings["team"], over["over"], ball_index)
                if delivery and None not in key:
                    date = default_date if rng.random() < 0.9 else rng.one(DATES)
                    rows[key] = (
                        _flatten_delivery(delivery)
                        | dict(zip(DELIVERY_KEY, key))
                        | {"meta_date": date}
                    )
    return list(rows.values())


def _random_messages(rng, balls):
    key_rows = balls[:120] + [row | {"id": "live-" + row["id"]} for row in balls[-150:]]
    messages = []
    for msg_id in range(2**60, 2**60 + 600):
        key_row = rng.choice(key_rows)
        payload = rng.choice(balls) | {name: key_row[name] for name in DELIVERY_KEY}
        timing = {
            "at": 300 * rng.randrange(120),
            "delay": rng.choice([1, 600, 600.001, 90_000]),
        }
        msg = message(msg_id, voided=rng.random() < 0.25, **timing, **payload)
        messages.append(msg | {"bowled_at": rng.maybe(msg["bowled_at"])})
    return messages


def _random_files(rng):
    files = {
        f"{n}.json": json.dumps(_random_document(rng), indent=n % 2 or None)
        for n in range(20, 50)
    }
    files["20.json.json"] = json.dumps(_random_document(rng), ensure_ascii=False)
    files["21.json.json"] = files["21.json"][:-20]
    files["50.json"] = json.dumps([_random_document(rng)], ensure_ascii=False)
    files["51.json"] = json.dumps([_random_document(rng)] * 2)
    for n, body in enumerate(EDGE_CASE_BODIES):
        files[EDGE_CASE_FILE_NAMES[n % len(EDGE_CASE_FILE_NAMES)].format(f"odd{n}")] = (
            body
        )
    return [{"file_name": name, "body": body} for name, body in files.items()]


def _with_duplicates(rng, rows):
    duplicated_rows = [row for row in rows for _ in range(rng.choice([1] * 8 + [2, 3]))]
    rng.shuffle(duplicated_rows)
    return duplicated_rows


def generate_messy_tables(seed):
    """Generate rows for all five tables, keyed by table name."""
    rng = _RandomSampler(seed)
    stored_docs = {
        f"{rng.choice(['', '00', 'x_'])}{n}": _random_document(rng)
        for n in range(60, 160)
    }
    balls = [
        row
        for match_id, doc in stored_docs.items()
        for row in _flatten_document(rng, match_id, doc)
    ]
    headers = [
        {"id": match_id, "match_date": rng.one(DATES), "info": doc["info"]}
        for match_id, doc in stored_docs.items()
        if rng.random() < 0.95
    ]
    landed_docs = [{"id": str(n)} | _random_document(rng) for n in range(25)]
    landed_docs += [
        rng.choice(landed_docs) | {"id": str(rng.randrange(35))} for _ in range(12)
    ]
    return {
        "match_files": _random_files(rng),
        "match_docs": _with_duplicates(rng, landed_docs),
        "match_headers": _with_duplicates(rng, headers),
        "ball_log": _with_duplicates(rng, balls),
        "ball_feed": _with_duplicates(rng, _random_messages(rng, balls)),
    }
