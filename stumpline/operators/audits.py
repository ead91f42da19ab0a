"""Data quality checks for stored records that would make a scorecard or total incorrect."""

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_size,
    coalesce,
    col,
    count,
    exists,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    sha2,
    size,
    substring_index,
    to_json,
    try_element_at,
    unhex,
    when,
)

from stumpline.algorithms.joins import join_grouped
from stumpline.functions import wording
from stumpline.functions.dates import year_of
from stumpline.operators.deliveries import all_deliveries
from stumpline.operators.navigation import select_match
from stumpline.operators.repeats import (
    count_copies,
    count_delivery_copies,
    delivery_sets,
    members,
    aggregate_distinct_deliveries,
)
from stumpline.schema import DELIVERY_KEY, INNINGS_KEY


def _find_rule_violations(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Return one row per input row and violated ``rule``. A true condition is a violation."""
    violated_rules = array(
        *(when(condition, name) for name, condition in rules.items())
    )
    invalid_rows = df.filter(reduce(or_, rules.values()))
    return invalid_rows.withColumn("rule", explode(violated_rules)).dropna(
        subset="rule"
    )


def delivery_audit(balls: DataFrame, matches: DataFrame) -> DataFrame:
    """Return one row per delivery and violated ``rule``.

    - repeated: the delivery is duplicated.
    - missing_name, missing_runs: one of its three names or run counts is null.
    - bad_total: the total does not equal batter runs plus extras.
    - gap: the previous ball in the over is missing.
    - no_header: the match has no header.
    - not_in_squad: the batter is not on the team sheet.
    """
    row_rules = {
        "missing_name": isnull("batter") | isnull("bowler") | isnull("non_striker"),
        "missing_runs": isnull("batter_runs") | isnull("extras") | isnull("total"),
        "bad_total": col("total") != col("batter_runs") + col("extras"),
    }
    squad = try_element_at("players", "team")
    is_in_squad = array_contains(squad, col("batter")).eqNullSafe(True)
    content_rules = {
        **{name: col(name) for name in row_rules},
        "no_header": isnull("has_header"),
        "not_in_squad": isnotnull("batter") & squad.isNotNull() & ~is_in_squad,
    }
    position_rules = {
        "repeated": col("copies") > 1,
        "gap": (col("ball") > 0) & (col("copies_before") == 0),
    }

    headers = matches.select("id", "players", lit(True).alias("has_header"))
    delivery_groups = delivery_sets(balls.withColumns(row_rules), "batter", *row_rules)
    with_header = join_grouped(
        delivery_groups, headers.dropDuplicates(["id"]).hint("merge"), "id", "left"
    )
    content_violations = members(
        _find_rule_violations(with_header, content_rules)
    ).select(*DELIVERY_KEY, "rule")
    position_violations = _find_rule_violations(
        count_delivery_copies(balls), position_rules
    ).select(*DELIVERY_KEY, "rule")
    return content_violations.union(position_violations)


def header_audit(matches: DataFrame) -> DataFrame:
    """Return one row per match id and ``rule`` violated by its header.

    - repeated: the header is duplicated.
    - bad_date, no_event: the navigation menus have no valid date or event to list the match under.
    - misfiled: the match is listed under a different year from the one it was played in.
    - hidden: the menus resolve to another match between the same teams.
    - bad_teams: the match does not have two distinct teams.
    - bad_toss: the toss winner is not one of the teams, or the decision is missing.
    - bad_winner: the match winner is not one of the teams.
    - no_result_text: the page shows no result.
    - bad_squad: a team sheet is missing or empty, or has a null or duplicate name.
    """
    teams = array_compact(array("team1", "team2"))

    def is_match_team(col_name: str) -> Column:
        return array_contains(teams, col(col_name)).eqNullSafe(True)

    def has_invalid_squad(team: Column) -> Column:
        names = try_element_at("players", team)
        distinct_count = array_size(array_distinct(array_compact(names)))
        return ~(
            (distinct_count > 0) & (distinct_count == array_size(names))
        ).eqNullSafe(True)

    row_rules = {
        "bad_date": year_of("meta_date").isNull(),
        "misfiled": year_of("meta_date") != year_of("get(dates, 0)"),
        "no_event": isnull("event.name"),
        "bad_teams": size(array_distinct(teams)) < 2,
        "bad_toss": ~is_match_team("toss.winner") | isnull("toss.decision"),
        "bad_winner": isnotnull("outcome.winner") & ~is_match_team("outcome.winner"),
        "no_result_text": expr(wording.outcome_text()).isNull(),
        "bad_squad": exists(teams, has_invalid_squad),
    }
    rules = {name: col(name) for name in row_rules} | {
        "repeated": col("copies") > 1,
        "hidden": ~col("bad_date") & ~col("no_event") & isnull("shown"),
    }
    header_flags = count_copies(matches.withColumns(row_rules).select("id", *row_rules))
    visible_ids = select_match(matches).select("id", lit(True).alias("shown"))
    return _find_rule_violations(
        header_flags.join(visible_ids, "id", "left"), rules
    ).select("id", "rule")


def reconcile_scorecards(get_view: Callable[[str], DataFrame]) -> DataFrame:
    """Reconcile per-innings totals across the scorecard views, which are looked up by name.

    ``unexplained`` is bowling runs minus batting runs and displayed extras. Byes increase it, and
    a batter who is listed twice decreases it.
    """
    batting = (
        get_view("batting_card_ordered")
        .groupBy(*INNINGS_KEY)
        .agg(count("*").alias("batting_rows"), F.sum("runs").alias("batting_runs"))
    )
    bowling = (
        get_view("bowling_card_ordered")
        .groupBy(*INNINGS_KEY)
        .agg(
            count("*").alias("bowling_rows"),
            F.sum("runs").alias("bowling_runs"),
            F.sum("w").alias("bowler_wickets"),
        )
    )
    shown_extras = substring_index("extras", " ", 1).cast("long").alias("shown_extras")
    totals = get_view("innings_score").select(*INNINGS_KEY, "sc_wicket")
    for summary in (
        batting,
        bowling,
        get_view("extras_summary").select(*INNINGS_KEY, shown_extras),
    ):
        totals = totals.join(summary, INNINGS_KEY, "left")
    discrepancy = col("bowling_runs") - col("batting_runs") - col("shown_extras")
    results = get_view("match_result").select("id", "result_by").distinct()
    return (
        totals.fillna(0)
        .withColumn("unexplained", discrepancy)
        .join(results, "id", "left")
    )


def result_audit(balls: DataFrame, matches: DataFrame) -> DataFrame:
    """Validate each recorded result against ball totals: 'ok', 'wrong_winner' or 'wrong_margin'.

    Only matches decided by run totals alone are checked: two teams batted, one of them won, and
    no rain rule or other method applied.
    """
    recorded_results = (
        matches.filter(col("outcome.method").isNull())
        .select(
            "id", "outcome.winner", col("outcome.by")["runs"].alias("stated_margin")
        )
        .distinct()
    )
    is_winner = col("team") == col("winner")
    scores = (
        aggregate_distinct_deliveries(balls, INNINGS_KEY, sums={"runs": "total"})
        .join(recorded_results, "id")
        .groupBy("id", "winner", "stated_margin")
        .agg(
            count("*").alias("sides"),
            F.sum(when(is_winner, col("runs"))).alias("winner_runs"),
            F.sum(when(~is_winner, col("runs"))).alias("loser_runs"),
        )
        .filter((col("sides") == 2) & col("winner_runs").isNotNull())
    )
    actual_margin = col("winner_runs") - col("loser_runs")
    verdict = (
        when(actual_margin <= 0, "wrong_winner")
        .when(col("stated_margin") != actual_margin, "wrong_margin")
        .otherwise("ok")
    )
    return scores.select(
        "id",
        "winner",
        "winner_runs",
        "loser_runs",
        "stated_margin",
        verdict.alias("verdict"),
    )


def duplicate_matches(documents: DataFrame) -> DataFrame:
    """Find match ids with identical innings data, marking each group's smallest id as ``kept_id``.

    Only a SHA-256 digest of the innings is shuffled, and no pairwise comparison is needed.
    """
    with_deliveries = documents.filter(size(all_deliveries(col("innings"))) > 0)
    # Make the digest non-nullable so Spark does not recompute it for a null check.
    digest = coalesce(unhex(sha2(to_json("innings"), 256)), lit(b""))
    match_digests = with_deliveries.select(digest.alias("digest"), "id").distinct()
    duplicate_groups = (
        match_digests.groupBy("digest")
        .agg(F.min("id").alias("kept_id"), count("*").alias("n_ids"))
        .filter(col("n_ids") > 1)
    )
    return join_grouped(match_digests, duplicate_groups, "digest").select(
        "id", "kept_id", "n_ids"
    )
