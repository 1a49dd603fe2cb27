"""Tests that each named query with a SQL equivalent matches DuckDB's result on the same tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from guichet.catalog import discover_queries
from guichet.statements import has_statement, load_query_sql
from tests.comparison import assert_matches_sql

QUERIES = {
    name: query for name, query in discover_queries().items() if has_statement(query)
}


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Yield a future per selected test. Comparisons run concurrently as each leaves most cores idle."""

    def compare_with_sql(name: str, data_dir: str) -> None:
        query = QUERIES[name]
        assert_matches_sql(
            query(spark.newSession(), data_dir), load_query_sql(query), data_dir
        )

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in selected_tests
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (name, data_fixture): pool.submit(
            compare_with_sql, name, request.getfixturevalue(data_fixture)
        )
        for name, data_fixture in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["recorded_data", "awkward_data"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(comparisons, name, data):
    comparisons[name, data].result()
