"""Physical plans stay JVM-side, avoid cartesian products and push filters to the scan."""

from __future__ import annotations

import pytest

from payaudit import jobs

BAD = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    "quality_report", "quality_report_extended", "audit_report", "foreign_key_check", "column_profile",
    "customer_audit_summary", "merchant_audit_summary", "payment_audit_mart", "payment_quality_by_day",
    "orphan_foreign_key_rows", "duplicate_unique_values", "daily_limit_replay", "approx_column_profile",
])
def test_no_python_and_no_cartesian(spark, sf0001, name):
    text = plan_text(getattr(jobs, name)(spark, sf0001))
    assert not [b for b in BAD if b in text], name


def test_high_value_filter_reaches_the_scan(spark, sf0001):
    df = jobs.high_value_without_strong_auth(spark, sf0001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(Amount), GreaterThan(Amount," in text
    assert "ReadSchema: struct<TransactionID:bigint,Amount:decimal(15,2),AuthLogID:bigint>" in text


def payment_scans(df) -> int:
    return sum("payment.parquet" in line for line in plan_text(df).splitlines() if "FileScan" in line)


def test_payment_scans_stay_few(spark, sf0001):
    # The dangling references are computed once, so the daily trend reads the payment table once.
    assert payment_scans(jobs.payment_quality_by_day(spark, sf0001)) == 1
    # Payments are read as child rows, as child keys and as parents. The optimizer copies the parents'
    # side to each of the six child tables; at run time the copies share one exchange.
    assert payment_scans(jobs.orphan_foreign_key_rows(spark, sf0001)) <= 8
