"""Every rate-table query that has reference SQL agrees with DuckDB, on clean and odd tables."""

from __future__ import annotations

import pytest

from ratelens.plans import  exploration, rates_pipeline, reports
from ratelens.plans.reference_sql import reference_sql
from tests.frames import assert_same, duckdb_result

SQL = reference_sql()
MODULES = (exploration, rates_pipeline, reports,)
JOBS = {n: getattr(m, n) for n in SQL for m in MODULES if hasattr(m, n)}
NAMES = sorted(JOBS)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf001, name):
    actual = JOBS[name](spark, sf001).toPandas()
    assert_same(actual, duckdb_result(sf001, SQL[name]))


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_on_odd_tables(spark, odd, name):
    actual = JOBS[name](spark, odd).toPandas()
    assert_same(actual, duckdb_result(odd, SQL[name]))
