"""Every query with an exact, deterministic result matches its DuckDB reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from starcast.catalog import all_queries
from starcast.evaluation import duckdb_sql as evaluation_sql
from starcast.features import duckdb_sql as features_sql
from starcast.models import duckdb_sql as models_sql
from starcast.plans import duckdb_sql as plans_sql
from tests.support import assert_matches_sql, get_physical_plan

QUERIES = all_queries()
SQL_STATEMENTS = {
    name: getattr(module, name.upper())
    for module in (features_sql, evaluation_sql, models_sql, plans_sql)
    for name in QUERIES
    if hasattr(module, name.upper())
}
# Disable broadcast joins for the edge-case dataset so it is joined the way large tables would be.
BROADCAST_LIMITS = {"medium_dir": "10MB", "edge_dir": "-1", "empty_dir": "10MB"}


def compare(session, name, data_dir):
    result_df = QUERIES[name](session, data_dir)
    assert_matches_sql(result_df, SQL_STATEMENTS[name], data_dir)
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in get_physical_plan(result_df)


@pytest.fixture(scope="module", params=BROADCAST_LIMITS)
def comparisons(spark, request):
    """Run the selected comparisons on one dataset concurrently, since each spends most of its time waiting."""
    data_dir = request.getfixturevalue(request.param)
    session = spark.newSession()
    session.conf.set(
        "spark.sql.autoBroadcastJoinThreshold", BROADCAST_LIMITS[request.param]
    )
    selected_tests = (
        test for test in request.session.items if test.module is request.module
    )
    query_names = dict.fromkeys(test.callspec.params["name"] for test in selected_tests)
    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(compare, session, name, data_dir) for name in query_names
        }


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
