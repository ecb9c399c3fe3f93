"""Every job with reference SQL returns the same rows as DuckDB on the same tables."""

from __future__ import annotations

import duckdb
import pytest

from conftest import assert_same_rows
from knitgraph.plans import edge_jobs, event_jobs, file_jobs, metric_jobs, order_jobs, structure_jobs
from knitgraph.plans.reference_sql import available, reference_sql

TABLES = ["edge_lines", "edge_events", "metric_lines", "lineitem"]
MODULES = [edge_jobs, metric_jobs, event_jobs, order_jobs, file_jobs, structure_jobs]


def job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


@pytest.fixture(scope="module")
def con(small_dir):
    c = duckdb.connect()
    c.execute("SET TimeZone='UTC'")
    for t in TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{small_dir}/{t}.parquet')")
    return c


@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql(spark, con, small_dir, name):
    actual = job(name)(spark, small_dir).collect()
    expected = con.execute(reference_sql(name)).fetchall()
    assert_same_rows(actual, expected)
