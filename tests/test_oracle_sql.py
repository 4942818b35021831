"""Every query that has a DuckDB statement returns the same rows in Spark."""

from __future__ import annotations

import pytest

from chargewell import jobs
from chargewell.plans.sql import all_statements
from tests.compare import compare, duckdb_rows
from tests.conftest import lake

STATEMENTS = all_statements()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_query_matches_sql(spark, name, scale):
    lake_dir = lake(scale)
    df = getattr(jobs, name)(spark, lake_dir)
    cols, expected = duckdb_rows(lake_dir, STATEMENTS[name])
    assert df.columns == cols
    problems = compare([tuple(r) for r in df.collect()], expected)
    assert not problems, problems
