"""Edge cases of the rules on small tables built here (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from payaudit import contract as C
from payaudit.operators import audit as A
from payaudit.operators import checks as Q
from payaudit.plans import payments as P
from payaudit.plans import reports as R

AS_OF = "2024-01-31 00:00:00"


def ts(s):
    return dt.datetime.fromisoformat(s)


def frame(spark, table, rows):
    return spark.createDataFrame(rows, C.BY_STORED[table].schema)


@pytest.fixture(scope="module")
def audit_tables(spark):
    customers = [(k, f"F{k}", f"L{k}", f"c{k}@x", None, None, f"{k:012d}", dt.date(1990, 1, 1), "Active")
                 for k in range(1, 9)]
    accounts = [(10 * k, k, "Checking", f"{k:016d}", Decimal("1.00"), dt.date(2023, 1, 1), "Active") for k in range(1, 9)]
    accounts.append((11, 1, "Savings", "0000000000000011", Decimal("1.00"), dt.date(2023, 1, 1), "Active"))
    logs = [
        (1, 5, None, "OTP", ts("2024-01-30 13:00:00"), "Success", "123456", None, None, "Low"),
        (2, 3, None, "Biometric", ts("2024-01-30 12:00:00"), "Failed", None, "b", None, "Low"),
        (3, 2, None, "Password", ts("2024-01-30 12:00:00"), "Success", None, None, None, "Low"),
    ]
    devices = [(1, 1, "Mobile", "d1", None, None, "Trusted", "Low"),
               (2, 1, "Mobile", "d2", None, None, "Suspicious", "Low"),
               (3, 2, "Mobile", "d3", None, None, "Blocked", "Low")]

    def pay(tid, acct, amount, when, device, log, kind="Online", status="Completed"):
        return (tid, acct, None, 1, Decimal(amount), ts(when), kind, status, device, log, "High")
    payments = [
        pay(1, 10, "10000000.00", "2024-01-30 12:00:00", 1, None),
        pay(2, 11, "10000000.01", "2024-01-30 00:00:00", 2, None),
        pay(3, 20, "20000000.00", "2024-01-30 12:00:00", 3, 3),
        pay(4, 30, "30000000.00", "2024-01-30 12:00:00", None, 2),
        pay(5, 40, "30000000.00", "2024-01-30 12:00:00", 99, 99),
        pay(6, 50, "30000000.00", "2024-01-30 12:00:00", None, None),
        pay(7, 50, "10000.00", "2024-01-30 13:00:00", None, 1),
        pay(8, 60, "30000000.00", "2024-01-29 23:59:59", None, None),
        pay(9, 70, "30000000.00", "2024-02-01 00:00:00", None, None),
        pay(10, 80, "30000000.00", "2024-01-30 12:00:00", None, None, "Refund", "Declined"),
        pay(11, 999, "30000000.00", "2024-01-30 12:00:00", None, None),
    ]
    return {"bank_customer": frame(spark, "bank_customer", customers),
            "bank_account": frame(spark, "bank_account", accounts),
            "auth_log": frame(spark, "auth_log", logs), "device": frame(spark, "device", devices),
            "payment": frame(spark, "payment", payments)}


def test_high_value_rule_edges(audit_tables):
    got = sorted(r.TransactionID for r in A.high_value_without_auth(audit_tables).collect())
    assert got == [2, 3, 5, 6, 8, 9, 10, 11]


def test_unverified_device_rule_edges(audit_tables):
    got = sorted((r.TransactionID, r.Status) for r in A.unverified_device_usage(audit_tables).collect())
    assert got == [(2, "Suspicious"), (3, "Blocked")]


def test_daily_limit_rule_edges(audit_tables):
    rows = A.daily_limit_without_auth(audit_tables, as_of=AS_OF).collect()
    assert sorted(r.CustomerID for r in rows) == [1, 4, 7, 8]
    totals = {r.CustomerID: r.TotalAmount for r in rows}
    assert totals[1] == Decimal("20000000.01")


def test_daily_limit_bounded_replay_leaves_out_later_payments(audit_tables):
    rows = A.daily_limit_without_auth(audit_tables, as_of=AS_OF, bounded=True).collect()
    assert sorted(r.CustomerID for r in rows) == [1, 4, 8]


def test_daily_limit_counts_a_payment_once_when_its_log_is_stored_twice(audit_tables):
    # Payment 3 is exactly at the limit and authenticated by password; its log is stored three times here.
    copy = audit_tables["auth_log"].filter("AuthLogID = 3")
    repeated = {**audit_tables, "auth_log": audit_tables["auth_log"].union(copy).union(copy)}
    rule = A.daily_limit_without_auth(repeated, as_of=AS_OF)
    assert sorted(rule.collect()) == sorted(A.daily_limit_without_auth(audit_tables, as_of=AS_OF).collect())
    runs = P.daily_limit_replay(repeated, first=None, last=None)
    assert sorted(runs.collect()) == sorted(P.daily_limit_replay(audit_tables, first=None, last=None).collect())
    assert 2 not in {r.CustomerID for r in rule.collect()} | {r.CustomerID for r in runs.collect()}
    assert R.audit_report(repeated, as_of=AS_OF).collect()[2].Violations == 4


def test_audit_report_strings(audit_tables):
    rows = R.audit_report(audit_tables, as_of=AS_OF).collect()
    assert [tuple(r) for r in rows] == [
        ("High-Value Transaction Auth", "FAIL", "8 transactions >10M VND without strong auth", 8),
        ("Unverified Device Usage", "FAIL", "2 transactions from unverified devices", 2),
        ("Daily Transaction Limit Auth", "FAIL", "4 customers with >20M VND/day without strong auth", 4),
    ]


def test_uniqueness_counts_values_under_collation(spark):
    # Made-up e-mail spellings that differ by case, accent, width and a trailing blank.
    rows = [(1, "a@x"), (2, "A@X"), (3, "á@x"), (4, "a@x "), (5, None), (6, None), (7, "ａ@x")]
    df = spark.createDataFrame(rows, "k long, v string")
    collated = Q.duplicated_values(df, "v", "UNICODE_CI_AI").collect()
    assert len(collated) == 2
    assert sorted(r.rows for r in collated) == [2, 4]
    exact = Q.duplicated_values(df, "v", None).collect()
    assert len(exact) == 1


def test_foreign_key_counts(spark):
    child = spark.createDataFrame([(1, 1), (2, 9), (3, 9), (4, None)], "id long, fk long")
    parent = spark.createDataFrame([(1,), (1,), (None,)], "pk long")
    assert Q.orphan_keys(child, "fk", parent, "pk").agg(F.sum("rows")).first()[0] == 2
    empty = spark.createDataFrame([], "pk long")
    assert Q.orphan_keys(child, "fk", empty, "pk").agg(F.sum("rows")).first()[0] == 3


def _empty_tables(spark):
    return {t.stored: spark.createDataFrame([], t.schema) for t in C.TABLES}


def test_report_shape_and_order_on_empty_tables(spark):
    rows = R.quality_report(_empty_tables(spark)).collect()
    assert [r.Ordinal for r in rows] == list(range(1, 69))
    assert all(r.Status == "PASS" and r.Violations == 0 for r in rows)
    checks = [r.Check for r in rows]
    assert checks[:47] == ["Null Check"] * 47 and checks[47:52] == ["Uniqueness Check"] * 5
    assert checks[52] == "Format Check" and checks[53:] == ["Foreign Key Integrity"] * 15
    assert rows[0].Details == "0 null values found"
    assert rows[47].Details == "No duplicates" and rows[52].Details == "All CCCDs valid"
    assert rows[53].Details == "0 invalid foreign keys found"
    assert (rows[0].Table, rows[0].Column) == ("Customer", "CustomerID")
    assert (rows[-1].Table, rows[-1].Column) == ("FraudAlert", "AuthLogID")


def test_extended_report_has_127_rules(spark):
    rows = R.quality_report(_empty_tables(spark), extended=True).collect()
    assert [r.Ordinal for r in rows] == list(range(1, 128))
    checks = [r.Check for r in rows[68:]]
    assert checks == (["Allowed Values Check"] * 16 + ["Range Check"] * 2 + ["Primary Key Check"] * 8
                      + ["Width Check"] * 33)


def test_primary_key_and_width_and_range_rules(spark):
    merchants = frame(spark, "merchant", [
        (1, "m" * 256, None, None, 101), (1, "ok", None, None, 100), (None, "x", None, None, -1),
        (2, "e\u0301" * 128, None, None, 0)])  # decomposed letters: 256 code points
    tables = {**_empty_tables(spark), "merchant": merchants}
    pk = {r.Table: r.Violations for r in Q.primary_key_check(tables).collect()}
    assert pk["Merchant"] == 3
    width = {(r.Table, r.Column): r.Violations for r in Q.width_check(tables).collect()}
    assert width[("Merchant", "MerchantName")] == 2
    rng = {r.Table: r.Violations for r in Q.range_check(tables).collect()}
    assert rng["Merchant"] == 2


def test_money_width_rule_on_stored_values(spark):
    stored = spark.createDataFrame([(1, Decimal("12345678901234.00")), (2, Decimal("1.005")), (3, Decimal("10.50"))],
                                   "TransactionID long, Amount decimal(20,3)")
    got = stored.filter(Q.row_predicate(Q.Rule("payment", "Amount", Q.WIDTH_CHECK, "money"))).collect()
    assert sorted(r.TransactionID for r in got) == [1, 2]


def test_distinct_sketch_follows_the_collation(spark):
    # Made-up addresses spelled four ways that the unique-column comparison treats as one.
    rows = [(f"{c}{i}@x",) for i in range(200) for c in ["a", "A", "á", "ａ"]]
    df = spark.createDataFrame(rows, "v string")
    est = df.select(F.approx_count_distinct(F.collate("v", "UNICODE_CI_AI"), 0.02)).first()[0]
    assert abs(est - 200) <= 10
