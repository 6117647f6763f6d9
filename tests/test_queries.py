"""Tests for all named queries on edge-case and empty tables, using reference SQL if defined."""

from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from scoreboard.catalog import get_all_queries, get_expected_sql
from tests.compare import assert_same_rows, query_reference_layers
from tests.helpers import plan_of, run_concurrently

# The iterative models take longest, so they start first.
QUERIES = dict(
    sorted(
        get_all_queries().items(), key=lambda item: "models" not in item[1].__module__
    )
)


def run_selected_queries(request, spark, data_dir: str) -> dict:
    """Run the queries needed by the selected tests that use the requesting fixture.

    Return a future of (actual rows, query plan, expected rows or None) per query name.
    """

    def run_query(name):
        df = QUERIES[name](spark, data_dir)
        sql = get_expected_sql(QUERIES[name])
        return (
            df.toArrow(),
            plan_of(df),
            query_reference_layers(data_dir, sql) if sql else None,
        )

    module_tests = (
        test for test in request.session.items if test.module is request.module
    )
    tests = [test for test in module_tests if request.fixturename in test.fixturenames]
    selected = {test.callspec.params["name"] for test in tests}
    return run_concurrently(
        {name: partial(run_query, name) for name in QUERIES if name in selected}
    )


@pytest.fixture(scope="module")
def on_odd_tables(request, spark, odd_dir):
    return run_selected_queries(request, spark, odd_dir)


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, empty_dir):
    return run_selected_queries(request, spark, empty_dir)


@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if get_expected_sql(query)]
)
def test_query_matches_reference_sql(on_odd_tables, name):
    actual, plan, expected = on_odd_tables[name].result()
    assert_same_rows(actual, expected)
    for expensive_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "EvalPython",
    ):
        assert expensive_operator not in plan


@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if not get_expected_sql(query)]
)
def test_model_returns_finite_values_on_edge_cases(on_odd_tables, name):
    actual, plan, _ = on_odd_tables[name].result()
    assert actual.num_rows > 0
    for column in actual.columns:
        assert (
            not pa.types.is_floating(column.type)
            or pc.all(pc.is_finite(column)).as_py()
        )
    for expensive_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert expensive_operator not in plan


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(on_empty_tables, name):
    actual, _, expected = on_empty_tables[name].result()
    if expected is None:
        assert actual.num_rows == 0
    else:
        assert_same_rows(actual, expected)
