"""Every query with reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import os

import pytest

from payaudit import jobs, oracles
from tests.compare import duckdb_rows, spark_rows

NAMES = sorted(oracles.SQL_FILES)


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_query_matches_reference_sql(spark, data_dir, name, scale):
    folder = f"{data_dir}/{scale}"
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    got = spark_rows(getattr(jobs, name)(spark, folder))
    want = duckdb_rows(oracles.load(oracles.SQL_FILES[name]), folder)
    assert got == want, (name, sum((got - want).values()), sum((want - got).values()),
                         list((got - want).items())[:3], list((want - got).items())[:3])


@pytest.mark.parametrize("name", ["daily_limit_without_strong_auth", "daily_limit_replay", "audit_counts_by_day",
                                  "customer_daily_spend"])
def test_time_rules_ignore_the_session_time_zone(spark, data_dir, name):
    folder = f"{data_dir}/sf0.01"
    want = spark_rows(getattr(jobs, name)(spark, folder))
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = spark_rows(getattr(jobs, name)(spark, folder))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == want
