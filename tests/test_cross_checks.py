"""Cross-check each query against its reference SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from stumpline.queries import all_queries, cross_check_sql, list_cross_checked_queries
from tests.support.rows import assert_same_rows, run_duckdb_query

QUERIES = all_queries()


@pytest.fixture(scope="module", params=["sample_dir", "messy_dir", "empty_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, any_dir):
    """Yield a future for each selected query. These small queries run faster concurrently."""

    def run_query(name):
        return QUERIES[name](spark, any_dir).toArrow()

    selected_tests = [
        item for item in request.session.items if "results" in item.fixturenames
    ]
    query_names = dict.fromkeys(test.callspec.params["name"] for test in selected_tests)
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", list_cross_checked_queries())
def test_query_matches_reference_sql(results, any_dir, name):
    expected = run_duckdb_query(any_dir, cross_check_sql(name))
    assert_same_rows(results[name].result(), expected)


def test_file_validation_matches_reference_sql(spark, data_dir):
    validation_df = QUERIES["validate_files"](spark, data_dir)
    expected = run_duckdb_query(data_dir, cross_check_sql("file_verdicts"))
    assert_same_rows(validation_df.drop("detail"), expected)
    assert validation_df.filter("(verdict = 'ok') != (detail IS NULL)").isEmpty()


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in list_cross_checked_queries()]
)
def test_query_without_reference_sql_runs_on_empty_tables(spark, empty_dir, name):
    expected = [("all", None, 0, 0)] if name == "approx_active_players" else []
    assert QUERIES[name](spark, empty_dir).collect() == expected
