"""Scorecard text formatting. A null in any placeholder makes the whole string null.

Expressions are built as Spark SQL strings because persistent catalog views also use them.
"""

from string import Formatter

from stumpline.functions.scoring import (
    BALLS_PER_OVER,
    ITEMISED_EXTRAS,
    OVERS_PER_INNINGS,
)

# Scorecard templates. Consumers match on these strings, so case and whitespace are significant.
WON_BY_WICKETS = "{winner} Won by {margin} wickets"
WON_BY_RUNS = "{winner} won by {margin} runs"
SETTLED_BY_ELIMINATOR = "match {result} and {eliminator} Eliminated from tournament"
SETTLED_BY_BOWL_OUT = "match {result} and in bowl out {bowl_out} won"
TOSS = "Toss: {winner},elected {decision} first"
RUNS_AND_WICKETS = "{runs}-{wickets}"
OVER_AND_BALL = "{over_no}.{ball}"
HEADLINE = "{sc_wicket}({over_status})"
EXTRAS = "{itemised} ( {legbyes} LB,{noballs} NB,{wides} WD)"
FALL_OF_WICKET = "{sum_ball}-{wicket_no} ({wickets_player_out},{w_ov})"
NOT_OUT = "Not Out"
DISMISSALS = {
    "caught": "c {fielder} b {bowler}",
    "bowled": "b {bowler}",
    "lbw": "lbw {bowler}",
    "caught and bowled": "c&b {bowler}",
    "hit wicket": "hit wicket b {bowler}",
    "stumped": "st {fielder} b {bowler}",
}
RUN_OUT_BY_ONE = "run out ({fielder})"
RUN_OUT_BY_TWO = "run out ({fielder},{second_fielder})"


def render_template_sql(template: str, **field_exprs: str) -> str:
    """Build SQL that renders a template. Placeholders default to the column of the same name."""
    parts = []
    for literal, field_name, _, _ in Formatter().parse(template):
        if literal:
            parts.append(f"'{literal}'")
        if field_name:
            parts.append(f"string({field_exprs.get(field_name, field_name)})")
    return f"concat({', '.join(parts)})"


def dismissal_text() -> str:
    """Build SQL describing a delivery's first dismissal, or just its kind if it has no template."""
    fielders = "get(wickets, 0).fielders"
    fielder_names = {
        "fielder": f"get({fielders}, 0).name",
        "second_fielder": f"get({fielders}, 1).name",
    }
    when_clauses = (
        f"WHEN '{kind}' THEN {render_template_sql(template, **fielder_names)}"
        for kind, template in DISMISSALS.items()
    )
    return f"""CASE wickets_kind {" ".join(when_clauses)}
        WHEN 'run out' THEN CASE
            WHEN array_size({fielders}) = 1 THEN {render_template_sql(RUN_OUT_BY_ONE, **fielder_names)}
            WHEN array_size({fielders}) > 1 THEN {render_template_sql(RUN_OUT_BY_TWO, **fielder_names)}
            ELSE wickets_kind END
        ELSE wickets_kind END"""


def result_text(unit: str, margin: str, prefix: str = "") -> str:
    """Build SQL for the result text from a margin and unit. ``prefix`` qualifies other fields."""
    field_exprs = {
        name: prefix + name for name in ("winner", "result", "eliminator", "bowl_out")
    }
    field_exprs["margin"] = margin
    return f"""CASE
        WHEN {unit} = 'wickets' THEN {render_template_sql(WON_BY_WICKETS, **field_exprs)}
        WHEN {unit} = 'runs' THEN {render_template_sql(WON_BY_RUNS, **field_exprs)}
        WHEN {unit} IS NOT NULL THEN {prefix}result
        WHEN {prefix}eliminator IS NOT NULL THEN {render_template_sql(SETTLED_BY_ELIMINATOR, **field_exprs)}
        WHEN {prefix}bowl_out IS NOT NULL THEN {render_template_sql(SETTLED_BY_BOWL_OUT, **field_exprs)}
        ELSE {prefix}result END"""


def margin_unit() -> str:
    """Build SQL for the winning margin's unit in ``outcome``; the minimum if there are several."""
    return "array_min(map_keys(outcome.`by`))"


def outcome_text() -> str:
    """Build SQL for the result text from a match header's ``outcome``."""
    return result_text(
        margin_unit(), f"try_element_at(outcome.`by`, {margin_unit()})", "outcome."
    )


def toss_text() -> str:
    """Build SQL for the toss text from a match header's ``toss``."""
    return render_template_sql(TOSS, winner="toss.winner", decision="toss.decision")


def overs_text(over_no: str, ball: str) -> str:
    """Build SQL for the overs label of an innings, given the position of its last delivery.

    Only a full innings rolls over to '20'; a completed fifteenth over is shown as '14.6'.
    """
    is_complete = (
        f"{over_no} = {OVERS_PER_INNINGS - 1} AND {ball} + 1 >= {BALLS_PER_OVER}"
    )
    in_progress_label = render_template_sql(
        OVER_AND_BALL, over_no=over_no, ball=f"{ball} + 1"
    )
    return f"if({is_complete}, '{OVERS_PER_INNINGS}', {in_progress_label})"


def extras_text(**columns: str) -> str:
    """Build a SQL aggregate itemising leg byes, no-balls and wides, excluding byes and penalties.

    Each extra defaults to the column of the same name unless overridden in ``columns``.
    """
    sums = {
        extra: f"coalesce(sum({columns.get(extra, extra)}), 0)"
        for extra in ITEMISED_EXTRAS
    }
    return render_template_sql(EXTRAS, itemised=" + ".join(sums.values()), **sums)
