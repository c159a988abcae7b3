"""Tests shared across reports: parity with the reference SQL and JVM-only execution plans."""

from __future__ import annotations

import re

import duckdb
import pyarrow.parquet as pq
import pytest

from gramloom.llm import queries
from tests.support import assert_same_rows

TABLES = ["documents", "pages", "embeddings", "benchmark"]


@pytest.mark.parametrize(
    "report, statement",
    [
        pytest.param(queries.url_verdicts, queries.URL_VERDICTS_SQL, id="urls"),
        pytest.param(
            queries.common_line_report, queries.COMMON_LINE_REPORT_SQL, id="lines"
        ),
    ],
)
def test_report_matches_reference_sql(spark, medium_dir, report, statement):
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{medium_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(statement).to_arrow_table()
    assert_same_rows(report(spark, medium_dir).toArrow(), expected)


@pytest.mark.parametrize("report", [queries.url_verdicts, queries.common_line_report])
def test_report_plan_has_no_python_operators(spark, small_dir, report):
    plan = report(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas|ExistingRDD", plan)
