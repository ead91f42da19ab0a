"""Persistent views in a warehouse's namespace, available to every session sharing the catalog.

The catalog stores each view as SQL over named tables, so views stay current when the tables are
rebuilt. The cards read their figures and dismissal statuses from the summary tables. Views that read
deliveries directly exclude rows with a null team or over number, which don't belong on a scorecard.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from stumpline.functions import wording
from stumpline.functions.dates import year_sql
from stumpline.functions.scoring import LAST_BALL, POSITION_NUMBER
from stumpline.functions.wording import render_template_sql
from stumpline.operators.deliveries import filter_scorecard_deliveries
from stumpline.operators.navigation import filter_by_values
from stumpline.operators.scorecard import match_scorecard
from stumpline.sources.tables import Warehouse, quote_identifier

# In these statements, {db} is a placeholder for the namespace.
_DELIVERIES_SUBQUERY = (
    "(SELECT * FROM {db}.deliveries WHERE team IS NOT NULL AND over_no IS NOT NULL)"
)
_UNIT = "get(won_by, 0).unit"
_MARGIN = "get(won_by, 0).margin"

SCORECARD_VIEWS = {
    "squad": """
        SELECT id, meta_date, team, bigint(place) AS squad_pos, player_name
        FROM {db}.match_players
        LATERAL VIEW inline(players) sheets AS team, names
        LATERAL VIEW posexplode(names) listed AS place, player_name
    """,
    "match_result": f"""
        SELECT id, meta_date, {_UNIT} AS type, {wording.result_text(_UNIT, _MARGIN)} AS result_by
        FROM {{db}}.match_outcome
    """,
    "batting_card": """
        SELECT figures.*, status
        FROM {db}.batting_score figures
        LEFT JOIN {db}.dismissals outs ON outs.id = figures.id AND wickets_player_out = batter
    """,
    "batting_order": f"""
        SELECT id, team, batter, bigint(
            dense_rank() OVER (PARTITION BY id, team ORDER BY min({POSITION_NUMBER}))
        ) AS batter_order
        FROM {_DELIVERIES_SUBQUERY} GROUP BY id, team, batter
    """,
    "batting_card_ordered": """
        SELECT id, meta_date, * EXCEPT (id, meta_date)
        FROM {db}.batting_card LEFT JOIN {db}.batting_order USING (id, team, batter)
    """,
    "bowling_order": f"""
        SELECT id, team, bowler, min(over_no) AS min_over_no,
            bigint(dense_rank() OVER (PARTITION BY id, team ORDER BY min(over_no))) AS bowler_order
        FROM {_DELIVERIES_SUBQUERY} GROUP BY id, team, bowler
    """,
    "bowling_card_ordered": """
        SELECT id, meta_date, * EXCEPT (id, meta_date, min_over_no)
        FROM {db}.bowling_score LEFT JOIN {db}.bowling_order USING (id, team, bowler)
    """,
    "innings_score": f"""
        WITH labels AS (
            SELECT id, team,
                {render_template_sql(wording.RUNS_AND_WICKETS, runs="sum(total)", wickets="count(wickets.kind)")}
                    AS sc_wicket,
                {wording.overs_text("max(over_no)", LAST_BALL)} AS over_status
            FROM {_DELIVERIES_SUBQUERY} GROUP BY id, team
        )
        SELECT *, {render_template_sql(wording.HEADLINE)} AS score FROM labels
    """,
    "overs_status": "SELECT id, team, over_status FROM {db}.innings_score",
    "fall_of_wickets": f"""
        WITH counted AS (
            SELECT id, team, over_no, ball, wickets_player_out,
                sum(total) AS runs, count(*) AS copies
            FROM {_DELIVERIES_SUBQUERY} GROUP BY ALL
        ),
        scored AS (
            SELECT *, sum(runs) OVER (PARTITION BY id, team ORDER BY over_no, ball) AS sum_ball
            FROM counted
        ),
        falls AS (
            SELECT *, dense_rank() OVER (PARTITION BY id, team ORDER BY over_no, ball) AS wicket_no,
                {render_template_sql(wording.OVER_AND_BALL)} AS w_ov
            FROM scored WHERE wickets_player_out IS NOT NULL
        )
        SELECT id, team, array_join(flatten(sort_array(collect_list(struct(
            over_no, ball, array_repeat({render_template_sql(wording.FALL_OF_WICKET)}, int(copies)) AS entries
        ))).entries), ',') AS result
        FROM falls GROUP BY id, team
    """,
    "did_not_bat": """
        SELECT id, team, array_join(
            sort_array(collect_list(struct(squad_pos, player_name))).player_name, ','
        ) AS player_list
        FROM {db}.squad
        ANTI JOIN (SELECT id, team, batter AS player_name FROM {db}.batting_score)
            USING (id, team, player_name)
        GROUP BY id, team
    """,
    "extras_summary": f"""
        SELECT id, team, {wording.extras_text()} AS extras FROM {_DELIVERIES_SUBQUERY} GROUP BY id, team
    """,
}

MENU_VIEWS = {
    "list_years": f"""
        SELECT DISTINCT {year_sql("meta_date")} AS year FROM {{db}}.staged_info
        ORDER BY year DESC NULLS LAST
    """,
    "list_events": f"""
        SELECT DISTINCT {year_sql("meta_date")} AS year, event.name FROM {{db}}.staged_info
        WHERE {year_sql("meta_date")} IS NOT NULL
    """,
    "list_matches": f"""
        SELECT {year_sql("meta_date")} AS year, event.name AS event_name, id, team1, team2
        FROM {{db}}.staged_info
        WHERE {year_sql("meta_date")} IS NOT NULL AND event.name IS NOT NULL
    """,
    "team_options": """
        SELECT DISTINCT year, event_name, side, team FROM {db}.list_matches
        LATERAL VIEW explode(map('team1', team1, 'team2', team2)) sides AS side, team
    """,
    "select_match": """
        SELECT year, event_name, team1, team2, min(id) AS id, count(DISTINCT id) AS n_matches
        FROM {db}.list_matches GROUP BY ALL
    """,
}


def create_or_replace_views(
    warehouse: Warehouse, views: Mapping[str, str] = SCORECARD_VIEWS
) -> None:
    """Create or replace the given views in the warehouse's namespace."""
    for name, statement in views.items():
        query = statement.replace("{db}", quote_identifier(warehouse.namespace))
        warehouse.spark.sql(
            f"CREATE OR REPLACE VIEW {quote_identifier(warehouse.namespace, name)} AS {query}"
        )


def browse(
    spark: SparkSession,
    namespace: str,
    year: int | None = None,
    event: str | None = None,
    team1: str | None = None,
    team2: str | None = None,
) -> DataFrame:
    """Return the scorecard for each selected year, event and team pair in a refreshed namespace.

    Filters set to ``None`` are ignored. The result is empty if no match satisfies the filters.
    A match with no deliveries yields one row containing its result and toss.
    """

    def read_table(name: str) -> DataFrame:
        return spark.table(quote_identifier(namespace, name))

    filters = {"year": year, "event_name": event, "team1": team1, "team2": team2}
    selected_matches = filter_by_values(read_table("select_match"), **filters)
    sources = filter_scorecard_deliveries(read_table("deliveries")), read_table(
        "staged_info"
    )
    if None not in filters.values():
        # With all filters set there is at most one match, so push its id down to the scans.
        match_ids = [row.id for row in selected_matches.collect()]
        sources = (df.filter(df["id"].isin(match_ids)) for df in sources)
    elif any(value is not None for value in filters.values()):
        sources = (
            df.join(selected_matches.select("id"), "id", "left_semi") for df in sources
        )
    scorecards = match_scorecard(*sources, unplayed=True)
    return selected_matches.join(scorecards, "id").select(
        *filters, "n_matches", *scorecards.columns
    )
