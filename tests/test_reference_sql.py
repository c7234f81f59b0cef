"""Every job that has reference SQL must return exactly the rows the SQL states."""

from __future__ import annotations

import pytest

from revsight.plans import jobs
from revsight.plans.reference_sql import reference_queries
from tests.compare import diff, duckdb_over, spark_rows, sql_rows

REFERENCE = reference_queries()


@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_matches_reference_sql(spark, sf001, name):
    job = getattr(jobs, name)
    got = spark_rows(job(spark, sf001))
    want = sql_rows(duckdb_over(sf001), REFERENCE[name])
    assert got == want, diff(got, want)


@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    """The same comparison over small tables full of NULLs, repeated rows and repeated keys."""
    job = getattr(jobs, name)
    got = spark_rows(job(spark, odd_dir))
    want = sql_rows(duckdb_over(odd_dir), REFERENCE[name])
    assert got == want, diff(got, want)
