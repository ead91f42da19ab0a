"""Publishing tables and scorecard views by name, and querying them with SQL."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, explode, lit

from stumpline.operators import batting, bowling, headers, innings


def scorecard_views(balls: DataFrame, matches: DataFrame) -> dict[str, DataFrame]:
    """Return the twelve scorecard views by name. Each supports predicate pushdown on ``id``."""
    return {
        "squad": headers.squad(matches),
        "match_result": headers.match_result(matches),
        "batting_card": batting.batting_card(balls),
        "batting_order": batting.batting_order(balls),
        "batting_card_ordered": batting.batting_card_ordered(balls),
        "bowling_order": bowling.bowling_order(balls),
        "bowling_card_ordered": bowling.bowling_card_ordered(balls),
        "overs_status": innings.overs_status(balls),
        "innings_score": innings.innings_score(balls),
        "fall_of_wickets": innings.fall_of_wickets(balls),
        "did_not_bat": batting.did_not_bat(balls, matches),
        "extras_summary": innings.extras_summary(balls),
    }


def register_temp_views(relations: Mapping[str, DataFrame]) -> list[str]:
    """Create or replace a temporary view for each DataFrame, and return the view names."""
    for name, df in relations.items():
        df.createOrReplaceTempView(name)
    return list(relations)


def run_sql(spark: SparkSession, statement: str, /, **parameters: object) -> DataFrame:
    """Run SQL against the published views. ``:name`` parameters are bound, never interpolated."""
    return spark.sql(statement, args=parameters)


def summarize_relations(
    relations: Mapping[str, DataFrame], name_column: str
) -> DataFrame:
    """Return the name, ``row_count`` and distinct id count (``n_ids``) of each relation."""
    spark = next(iter(relations.values())).sparkSession
    # A zero-weight placeholder row per name keeps empty relations in the result.
    placeholders = spark.range(1).select(
        explode(lit(list(relations))), lit(None), lit(0)
    )
    tagged = [df.select(lit(name), "id", lit(1)) for name, df in relations.items()]
    return (
        reduce(DataFrame.union, [*tagged, placeholders])
        .toDF(name_column, "id", "weight")
        .groupBy(name_column)
        .agg(F.sum("weight").alias("row_count"), count_distinct("id").alias("n_ids"))
    )
