"""Tables derived from the match header: match-level attributes, squads, toss and result.

These are projections: they do not deduplicate rows and never shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    col,
    explode,
    expr,
    flatten,
    get,
    map_entries,
    posexplode,
    sort_array,
    struct,
    transform,
)

from stumpline.functions import wording

_MATCH_KEYS = ["id", "meta_date"]


def raw_info(documents: DataFrame) -> DataFrame:
    """Select the header of each document, using its creation date as the match date."""
    return documents.select("id", col("meta.created").alias("match_date"), "info")


def staged_info(headers: DataFrame) -> DataFrame:
    """Flatten the ``info`` struct into columns, with the first two teams as team1 and team2."""
    columns = []
    for name in headers.schema["info"].dataType.names:
        if name == "teams":
            columns += [get("info.teams", i).alias(f"team{i + 1}") for i in range(2)]
        else:
            columns.append(f"info.{name}")
    return headers.select("id", col("match_date").alias("meta_date"), *columns)


def match_info(matches: DataFrame) -> DataFrame:
    """Return the match dimension: every header field that has no dedicated table."""
    return matches.drop("event", "officials", "outcome", "players", "registry", "toss")


def match_event(matches: DataFrame) -> DataFrame:
    """Return the tournament details of each match."""
    group = col("event.group").alias("group_name")
    return matches.select(
        *_MATCH_KEYS, "event.name", "event.stage", "event.match_number", group
    )


def match_officials(matches: DataFrame) -> DataFrame:
    """Return the umpires of each match and the first official listed in each other role."""

    def get_first_official(role: str) -> Column:
        return get(f"officials.{role}", 0).alias(role)

    return matches.select(
        *_MATCH_KEYS,
        get_first_official("reserve_umpires"),
        get_first_official("tv_umpires"),
        "officials.umpires",
        get_first_official("match_referees"),
    )


def match_outcome(matches: DataFrame) -> DataFrame:
    """Return the winner, margins, method and tie-breaks of each match."""
    margins = sort_array(map_entries("outcome.by"))
    return matches.select(
        *_MATCH_KEYS,
        "outcome.method",
        "outcome.result",
        margins.cast("array<struct<unit: string, margin: bigint>>").alias("won_by"),
        "outcome.bowl_out",
        "outcome.eliminator",
        "outcome.winner",
    )


def outcomes_without_margin(matches: DataFrame) -> DataFrame:
    """Return outcomes with a null margin: tied, abandoned, awarded or unrecorded results."""
    return match_outcome(matches.filter(col("outcome.by").isNull()))


def match_players(matches: DataFrame) -> DataFrame:
    """Return both squads and the person registry of each match as sorted arrays."""

    def extract_people(section: Column) -> Column:
        return transform(
            map_entries(section["value"]),
            lambda person: struct(
                section["key"].alias("section"),
                person["key"].alias("name"),
                person["value"].alias("person_id"),
            ),
        )

    squads = map_entries("players").cast(
        "array<struct<team: string, names: array<string>>>"
    )
    people = flatten(array_compact(transform(map_entries("registry"), extract_people)))
    return matches.select(
        *_MATCH_KEYS,
        sort_array(squads).alias("players"),
        sort_array(people).alias("registry"),
    )


def match_toss(matches: DataFrame) -> DataFrame:
    """Return the toss winner and decision of each match."""
    return matches.select(*_MATCH_KEYS, "toss.decision", "toss.winner")


def toss_summary(matches: DataFrame) -> DataFrame:
    """Return the toss of each match with its scorecard display text."""
    toss_text = expr(wording.toss_text()).alias("toss_text")
    return matches.select(*_MATCH_KEYS, "toss.winner", "toss.decision", toss_text)


def match_result(matches: DataFrame) -> DataFrame:
    """Return the result text of each match, with the margin unit as ``type``."""
    return matches.selectExpr(
        *_MATCH_KEYS,
        f"{wording.margin_unit()} AS type",
        f"{wording.outcome_text()} AS result_by",
    )


def team_sheets(matches: DataFrame) -> DataFrame:
    """Return one row per match and team, with the squad in the ``names`` array."""
    return matches.select(*_MATCH_KEYS, explode("players").alias("team", "names"))


def squad(matches: DataFrame) -> DataFrame:
    """Return one row per listed player, with their zero-based position on the team sheet."""
    exploded_names = posexplode("names").alias("squad_pos", "player_name")
    players = team_sheets(matches).select(*_MATCH_KEYS, "team", exploded_names)
    return players.withColumn("squad_pos", col("squad_pos").cast("long"))
