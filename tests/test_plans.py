"""Tests comparing each plan with its reference SQL on generated, edge-case and empty tables."""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from gramloom.plans.catalog import PLANS, equivalent_sql
from gramloom.sources.scratch import scratch_scope
from tests.support import (
    LARGE_TABLE_CONF,
    assert_same_rows,
    run_duckdb_query,
    settings,
    write_tables,
)

WITH_SQL = [name for name in PLANS if equivalent_sql(name)]


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def started():
    return {}


@pytest.fixture(scope="module")
def pool():
    executor = ThreadPoolExecutor(max_workers=6)
    yield executor
    executor.shutdown(cancel_futures=True)


@pytest.fixture
def run(spark, pool, started: dict[str, Future], request):
    """Return a function that runs the current test's plan.

    Small plans spend most of their time waiting, so all parametrized cases of a test are
    submitted to the thread pool at once.
    """

    def execute_plan(name, data_dir, conf):
        session = spark.newSession()
        with settings(session, conf), scratch_scope(session):
            return PLANS[name](session, data_dir).toArrow()

    def get_result(data_dir, conf=None):
        for item in request.session.items:
            if item.function is request.function and item.nodeid not in started:
                name = item.callspec.params["name"]
                started[item.nodeid] = pool.submit(
                    execute_plan, name, data_dir, conf or {}
                )
        return started[request.node.nodeid].result()

    return get_result


@pytest.mark.parametrize("name", WITH_SQL)
def test_plan_matches_sql(run, small_dir, name):
    assert_same_rows(run(small_dir), run_duckdb_query(small_dir, equivalent_sql(name)))


@pytest.mark.parametrize("name", WITH_SQL)
def test_plan_matches_sql_on_edge_cases(run, odd_dir, name):
    expected = run_duckdb_query(odd_dir, equivalent_sql(name))
    assert expected.num_rows > 0
    assert_same_rows(run(odd_dir), expected)


@pytest.mark.parametrize("name", WITH_SQL)
def test_plan_matches_sql_with_skew_handling(run, odd_dir, name):
    assert_same_rows(
        run(odd_dir, LARGE_TABLE_CONF), run_duckdb_query(odd_dir, equivalent_sql(name))
    )


@pytest.mark.parametrize("name", PLANS)
def test_plan_handles_empty_tables(run, empty_dir, name):
    result = run(empty_dir)
    if query := equivalent_sql(name):
        assert_same_rows(result, run_duckdb_query(empty_dir, query))
    else:
        assert result.num_rows == 0
