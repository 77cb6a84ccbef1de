"""Test that every query with reference SQL matches the result of that SQL in DuckDB."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from offblock.queries import catalog, load_sql_statements
from tests.support import (
    LARGE_SCALE_CONF,
    assert_same_rows,
    physical_plan,
    run_reference_sql,
)

UNSCALABLE_OPERATOR_PATTERN = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|EvalPython"
)
# This query exists to run user-supplied Python functions, but must do so on Arrow batches.
PYTHON_UDF_QUERY = "custom_value_functions"

CASES = {
    "sample tables": ("small_dir", {}),
    "odd rows as if large": ("odd_dir", LARGE_SCALE_CONF),
    "empty tables": ("empty_dir", {}),
}


@pytest.fixture(scope="module", params=list(CASES))
def runs(request, spark):
    """Run selected queries concurrently; return the data dir and (plan, rows) futures by name."""
    dir_fixture, spark_conf = CASES[request.param]
    data_dir = request.getfixturevalue(dir_fixture)
    session = spark.newSession()
    for key, value in spark_conf.items():
        session.conf.set(key, value)

    def run_query(name):
        result_df = catalog()[name](session, data_dir)
        return physical_plan(result_df), result_df.toArrow()

    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    query_names = sorted({item.callspec.params["name"] for item in selected_tests})
    with ThreadPoolExecutor(4) as pool:
        return data_dir, {name: pool.submit(run_query, name) for name in query_names}


@pytest.mark.parametrize("name", list(load_sql_statements()))
def test_query_matches_reference_sql(runs, name):
    data_dir, futures = runs
    plan, rows = futures[name].result()
    if name == PYTHON_UDF_QUERY:
        plan = plan.replace("ArrowEvalPython", "", 1)
    assert not UNSCALABLE_OPERATOR_PATTERN.search(plan)
    assert_same_rows(rows, run_reference_sql(data_dir, name))
