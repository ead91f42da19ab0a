"""Match lookup by year, then event, then teams.

Each option list is defined over all matches, and selections are applied to it as filters.
Passing ``None`` skips that filter.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    create_map,
    desc_nulls_last,
    explode,
    lit,
)

from stumpline.functions.dates import year_of


def filter_by_values(rows: DataFrame, **choices: str | int | None) -> DataFrame:
    """Apply an equality filter for each named column, skipping ``None`` values."""
    for column, value in choices.items():
        if value is not None:
            rows = rows.filter(col(column) == value)
    return rows


def match_lookup(
    rows: DataFrame, match_id: str | None = None, team: str | None = None
) -> DataFrame:
    """Filter any table or view to one match, team or innings. Ids are compared as strings."""
    return filter_by_values(
        rows, id=None if match_id is None else str(match_id), team=team
    )


def filter_event_matches(matches: DataFrame) -> DataFrame:
    """Add ``year`` and ``event_name`` columns, and drop matches where either is null."""
    event_columns = {"year": year_of("meta_date"), "event_name": col("event.name")}
    return matches.withColumns(event_columns).dropna(subset=list(event_columns))


def event_year(matches: DataFrame) -> DataFrame:
    """Return the date and year of each match. The year is null if the date is invalid."""
    return matches.select("meta_date", year_of("meta_date").alias("year"))


def list_years(matches: DataFrame) -> DataFrame:
    """List the distinct match years in descending order."""
    return (
        event_year(matches).select("year").distinct().orderBy(desc_nulls_last("year"))
    )


def list_events(matches: DataFrame, year: int | None = None) -> DataFrame:
    """List the events of each year. Matches without an event appear under a null name."""
    events = matches.select(year_of("meta_date").alias("year"), "event.name")
    return filter_by_values(events.dropna(subset="year"), year=year).distinct()


def list_matches(
    matches: DataFrame, year: int | None = None, event: str | None = None
) -> DataFrame:
    """List the fixtures of each event and year."""
    fixtures = filter_event_matches(matches).select(
        "year", "event_name", "id", "team1", "team2"
    )
    return filter_by_values(fixtures, year=year, event_name=event)


def team_options(
    matches: DataFrame, year: int | None = None, event: str | None = None
) -> DataFrame:
    """List the teams that can be selected as team1 and as team2 in each event and year."""
    sides = create_map(lit("team1"), "team1", lit("team2"), "team2")
    fixtures = list_matches(matches, year, event)
    return fixtures.select(
        "year", "event_name", explode(sides).alias("side", "team")
    ).distinct()


def select_match(
    matches: DataFrame,
    year: int | None = None,
    event: str | None = None,
    team1: str | None = None,
    team2: str | None = None,
) -> DataFrame:
    """Return one match id and the match count for each year, event and ordered pair of teams.

    If several matches qualify, the lexicographically smallest id is selected.
    """
    fixtures = filter_by_values(
        list_matches(matches, year, event), team1=team1, team2=team2
    )
    return fixtures.groupBy("year", "event_name", "team1", "team2").agg(
        F.min("id").alias("id"), count_distinct("id").alias("n_matches")
    )
