"""Cross-check the corpus queries expressible in plain SQL against their DuckDB equivalents."""

import duckdb
import pytest

from stumpline.llm import queries
from tests.support.rows import assert_same_rows


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.jaccard_join, "jaccard_components"),
        (queries.embedding_dedup, "cosine_components"),
        (queries.line_dedup, "lines_without_repeats"),
    ],
)
def test_query_matches_duckdb_sql(spark, sample_dir, query, statement):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(
            queries.read_cross_check_sql(statement)
        ).to_arrow_table()
    assert_same_rows(query(spark, sample_dir), expected)
