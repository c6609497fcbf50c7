"""Compare every query that has reference SQL with DuckDB's result on the same inputs."""

from concurrent.futures import ThreadPoolExecutor
from importlib import resources

import pytest

from tests.helpers import assert_matches_sql
from voltloom.queries import sql
from voltloom.queries.index import QUERIES

QUERIES_WITH_SQL = [
    name for name in QUERIES if resources.files(sql).joinpath(f"{name}.sql").is_file()
]


@pytest.fixture(scope="module")
def comparisons(request, spark, any_landing):
    """Run the selected comparisons concurrently on one landing zone and yield futures by name."""

    def compare(name):
        result = QUERIES[name](spark, any_landing)
        return assert_matches_sql(result, any_landing, sql.statement(name))

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    query_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(compare, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, any_landing, name):
    row_count = comparisons[name].result()

    assert row_count or any_landing.endswith(
        "empty"
    ), "agreeing on no rows shows nothing"
