"""Audit views, alerts and units on a few payments made up for these tests, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from payaudit import contract as C
from payaudit import jobs
from payaudit.operators import generate as G
from payaudit.operators import profile as PR
from payaudit.operators.graph import connected_components
from payaudit.operators.joins import left_join_nonnull
from payaudit.plans import alerts as AL
from payaudit.plans import payments as P
from payaudit.plans import reports as R
from payaudit.plans import units as U
from payaudit.sources import sinks
from payaudit.sources.tables import load_tables

FIRST, SECOND = dt.date(2025, 3, 1), dt.date(2025, 3, 2)
M = 1_000_000


def frame(spark, table, rows):
    """Rows given as dicts; columns left out are NULL."""
    schema = C.BY_STORED[table].schema
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def payment(key, account, merchant, millions, when, device=None, log=None):
    return {"TransactionID": key, "AccountID": account, "MerchantID": merchant, "Amount": Decimal(millions * M),
            "TransactionDate": when and dt.datetime.fromisoformat(when), "DeviceID": device, "AuthLogID": log}


@pytest.fixture(scope="module")
def tables(spark):
    repeated = payment(4, 30, 2, 12, "2025-03-02 00:00:00", device=2, log=2)
    return {
        "bank_customer": frame(spark, "bank_customer", [{"CustomerID": k, "FirstName": f"F{k}", "LastName": f"L{k}"} for k in (1, 2, 3)]),
        "bank_account": frame(spark, "bank_account", [{"AccountID": 10 * k, "CustomerID": k} for k in (1, 2, 3)]),
        "card": frame(spark, "card", []),
        "merchant": frame(spark, "merchant", [{"MerchantID": 1}, {"MerchantID": 2}]),
        "device": frame(spark, "device", [{"DeviceID": 1, "Status": "Trusted"}, {"DeviceID": 2, "Status": "Blocked"}]),
        # The OTP log is stored twice.
        "auth_log": frame(spark, "auth_log", [{"AuthLogID": 1, "AuthType": "OTP"}, {"AuthLogID": 1, "AuthType": "OTP"},
                                              {"AuthLogID": 2, "AuthType": "Password"}]),
        "payment": frame(spark, "payment", [
            payment(1, 10, 1, 15, "2025-03-01 10:00:00", device=2),
            payment(2, 10, 1, 9, "2025-03-01 12:00:00"),
            payment(3, 20, 2, 30, "2025-03-01 09:00:00", device=1, log=1),
            repeated, repeated,
            payment(5, 99, 1, 50, "2025-03-02 08:00:00", device=77, log=77),  # its account, device and log are missing
            payment(6, None, None, 11, None),
        ]),
        "fraud_alert": frame(spark, "fraud_alert", [{"AlertID": 7, "TransactionID": 1, "Status": "Open"},
                                                    {"AlertID": 8, "TransactionID": 4, "Status": "Resolved"}]),
    }


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def expect(df, *want):
    assert rows(df) == sorted(want, key=repr)


def test_customer_summary(tables):
    expect(P.customer_audit_summary(tables, as_of="2025-03-03 00:00:00"),
           (1, 2, Decimal("24000000.00"), 1, 1, False), (2, 1, Decimal("30000000.00"), 0, 0, False),
           (3, 2, Decimal("24000000.00"), 2, 2, True))


def test_merchant_summary(tables):
    expect(P.merchant_audit_summary(tables),
           (1, 3, Decimal("74000000.00"), 2, 1, 0.5), (2, 3, Decimal("54000000.00"), 2, 2, 0.5))


def test_unalerted_violations(tables):
    expect(P.unalerted_audit_violations(tables), (5, True, False), (6, True, False))


def test_audit_counts_by_day(tables):
    expect(P.audit_counts_by_day(tables), (FIRST, 3, 1, 1), (SECOND, 3, 3, 2), (None, 1, 1, 0))


def test_daily_limit_replay(tables):
    expect(P.daily_limit_replay(tables),
           (dt.datetime(2025, 3, 2), 1, "F1", "L1", Decimal("24000000.00")),
           (dt.datetime(2025, 3, 3), 3, "F3", "L3", Decimal("24000000.00")))


def test_daily_spend_counts_a_repeated_log_once(tables):
    expect(P.customer_daily_spend(tables), (1, FIRST, 2, Decimal("24000000.00"), 0),
           (2, FIRST, 1, Decimal("30000000.00"), 1), (3, SECOND, 2, Decimal("24000000.00"), 0))


def test_audit_report_counts(tables):
    assert [r.Violations for r in R.audit_report(tables, as_of="2025-03-03 00:00:00").collect()] == [5, 3, 1]


def test_alert_coverage(tables):
    high, device, daily = R.HIGH_VALUE_AUTH, R.UNVERIFIED_DEVICE, R.DAILY_LIMIT_AUTH
    expect(AL.alert_coverage_by_rule(tables),
           (FIRST, high, 1, 1, 1.0), (SECOND, high, 2, 0, 0.0), (None, high, 1, 0, 0.0),
           (FIRST, device, 1, 1, 1.0), (SECOND, device, 1, 0, 0.0), (FIRST, daily, 1, 1, 1.0), (SECOND, daily, 1, 0, 0.0))


def test_new_alerts_cover_what_has_none(spark, tables):
    without = {**tables, "fraud_alert": tables["fraud_alert"].limit(0)}
    alerts, ownerless = AL.new_fraud_alerts(without)
    expect(alerts.select("AlertID", "TransactionID", "CustomerID", "DeviceID", "AuthLogID", "Status"),
           (1, 1, 1, 2, None, "Open"), (2, 4, 3, 2, 2, "Open"))
    expect(ownerless, (5,), (6,))
    again, _ = AL.new_fraud_alerts({**tables, "fraud_alert": alerts})
    assert again.isEmpty()


def test_second_run_raises_only_what_is_new(spark, data_dir, scratch_dir):
    import shutil
    shutil.copytree(f"{data_dir}/sf0.001", f"{scratch_dir}/bank")
    table = f"{scratch_dir}/alerts"  # a folder, so that files can be added
    spark.read.parquet(f"{scratch_dir}/bank/fraud_alert.parquet").write.parquet(table)
    before = spark.read.parquet(table).count()
    raised = jobs.raise_fraud_alerts(spark, f"{scratch_dir}/bank", target=table).count()
    stored = spark.read.parquet(table)
    assert raised > 0 and stored.count() == before + raised == stored.select("AlertID").distinct().count()
    assert jobs.raise_fraud_alerts(spark, f"{scratch_dir}/bank", target=table).isEmpty()
    assert spark.read.parquet(table).count() == before + raised


def test_velocity_windows(spark):
    paid = [payment(1, 10, 1, 1, "2025-03-01 10:30:00", device=1), payment(1, 10, 1, 1, "2025-03-01 10:30:00", device=1),
            payment(2, 10, 1, 1, "2025-03-01 11:00:00", device=1), payment(3, 20, 1, 1, "2025-03-01 11:29:59", device=1),
            payment(4, None, 1, 1, "2025-03-01 11:30:00", device=1), payment(5, 20, 1, 1, "2025-03-01 12:29:59", device=1),
            payment(6, 20, 1, 1, None, device=1), payment(7, 20, 1, 1, "2025-03-01 10:30:00")]

    def at(h, m, s=0):
        return dt.datetime(2025, 3, 1, h, m, s)
    expect(AL.payment_velocity_by_device(frame(spark, "payment", paid)),
           (1, at(10, 30), 1, 1, False), (1, at(11, 0), 2, 1, False), (1, at(11, 29, 59), 3, 2, True),
           (1, at(11, 30), 3, 2, True), (1, at(12, 29, 59), 2, 1, False))


def test_customer_units_are_whole(spark):
    listed = {"AccountType": "Savings", "Status": "Active"}
    tables = {
        "bank_customer": frame(spark, "bank_customer", [{"CustomerID": 1, "Status": "Active"}, {"CustomerID": 2, "Status": "active"},
                                                        {"CustomerID": 3, "Status": "Active"}]),
        "bank_account": frame(spark, "bank_account", [{"AccountID": 10, "CustomerID": 1, **listed}, {"AccountID": 30, "CustomerID": 3, **listed},
                                                      {"AccountID": 90, "CustomerID": 9, **listed}]),
        "card": frame(spark, "card", [{"AccountID": 10, "CardType": "Debit", "Status": "Active"}, {"AccountID": 30, "CardType": "Debit"}]),
        "device": frame(spark, "device", []),
    }
    expect(U.judge_customer_units(U.customer_rows(tables)), (1, 3, [], True),
           (2, 1, ["Invalid Customer.Status: active. Must be one of ['Active', 'Suspended', 'Inactive']"], False),
           (3, 3, ["Invalid Card.Status: None. Must be one of ['Active', 'Blocked', 'Expired']"], False))


def test_absent_columns_load_with_their_defaults(spark, scratch_dir):
    frame(spark, "bank_account", [{"AccountID": 1}]).drop("Balance").write.parquet(f"{scratch_dir}/bank_account.parquet")
    frame(spark, "merchant", [{"MerchantID": 1}]).write.parquet(f"{scratch_dir}/merchant.parquet")
    loaded = load_tables(spark, scratch_dir, ["bank_account", "merchant"])
    assert loaded["bank_account"].first().Balance == Decimal("0.00")
    assert loaded["bank_account"].columns == C.ACCOUNT.names
    assert loaded["merchant"].first().RiskScore is None  # stored as NULL


def test_a_table_can_be_replaced_by_its_own_rows(spark, scratch_dir):
    path = f"{scratch_dir}/t"
    for step in (0, 1, 2):
        df = spark.read.parquet(path).selectExpr("id + 1 AS id") if step else spark.range(3)
        sinks.replace_table(df, path)
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == [2, 3, 4]


def test_rows_without_a_key_spread_over_tasks(spark):
    before = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        left = spark.range(8000).selectExpr("id", "CASE WHEN id % 2 = 0 THEN id END AS k")
        right = spark.range(0, 8000, 4).selectExpr("id AS k", "id AS v")
        joined = left_join_nonnull(left, right, "k", ["v"])
        sizes = [r["count"] for r in joined.filter("k IS NULL").groupBy(F.spark_partition_id()).count().collect()]
        assert joined.count() == 8000 and joined.filter("v IS NOT NULL").count() == 2000
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len(sizes) == 8 and max(sizes) < 2 * min(sizes)


def test_a_long_chain_is_one_component(spark):
    ids = spark.range(5000).selectExpr("id", "pmod(id * 2741 + 7, 5000) AS name")  # 2741 and 5000 share no factor
    chain = ids.alias("a").join(ids.alias("b"), F.expr("a.id + 1 = b.id")).selectExpr("a.name AS src", "b.name AS dst")
    groups = connected_components(chain)
    assert groups.count() == 5000 and groups.filter("component != 0").isEmpty()


def test_generated_numbers_are_spread_and_dates_follow_as_of(spark):
    customers = frame(spark, "bank_customer", [{"CustomerID": k} for k in range(500)])
    accounts = G.gen_accounts(customers, as_of="2020-01-01 00:00:00").collect()
    numbers = [a.AccountNumber for a in accounts]
    assert len(set(numbers)) == len(numbers)
    for place in range(16):
        assert {n[place] for n in numbers} == set("0123456789")
    assert max(a.OpenDate for a in accounts) <= dt.date(2020, 1, 1)


def test_sketch_counts_the_empty_string(spark):
    tables = {"merchant": frame(spark, "merchant", [{"MerchantName": n} for n in ("", "a", None)])}
    got = {r.Column: r.ApproxDistinct for r in PR.approx_column_profile(tables).collect()}
    assert round(got["MerchantName"]) == 2 and got["Category"] == 0


def test_a_small_graph_needs_few_jobs_and_a_large_one_gives_the_same(spark, monkeypatch):
    chain = spark.range(1, 3000).selectExpr("id AS src", "id - 1 AS dst")
    spark.sparkContext.setJobGroup("small graph", "components of a chain")
    try:
        small = connected_components(chain).collect()
        jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("small graph")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    monkeypatch.setattr("payaudit.operators.graph._EDGES_PER_TASK", 500)
    assert len(jobs) <= 6
    assert sorted(small) == sorted(connected_components(chain).collect()) == [(k, 0) for k in range(3000)]
