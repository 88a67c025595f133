"""Jobs without reference SQL, checked against brute-force versions, round trips and properties."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from payaudit import contract as C
from payaudit import jobs
from payaudit.operators import generate as G
from payaudit.operators import keys as K
from payaudit.operators.graph import connected_components
from payaudit.plans import daily as D
from payaudit.plans import payments as P
from payaudit.plans import reports as R
from payaudit.sources import sinks
from payaudit.sources.tables import load_tables
from payaudit.streaming import payments as ST
from tests.compare import duckdb_rows, norm_row, spark_rows


def test_column_profile_matches_brute_force(spark, sf0001):
    got = {(r.Table, r.Column): r for r in jobs.column_profile(spark, sf0001).collect()}
    assert len(got) == 67
    con = duckdb.connect()
    for t in C.TABLES:
        df = pd.read_parquet(f"{sf0001}/{t.stored}.parquet")
        for c in t.names:
            row = got[(t.stored, c)]
            assert row.Rows == len(df) and row.Nulls == int(df[c].isna().sum()), (t.stored, c)
            want = con.execute(f"SELECT COUNT(DISTINCT \"{c}\") FROM read_parquet('{sf0001}/{t.stored}.parquet')").fetchone()[0]
            assert row.Distinct == want, (t.stored, c)
    assert got[("payment", "Amount")].MinValue.endswith(".00") or "." in got[("payment", "Amount")].MinValue


def test_approximate_profiles_within_bounds(spark, sf001):
    exact = {(r.Table, r.Column): r for r in jobs.column_profile(spark, sf001).collect()}
    for r in jobs.approx_column_profile(spark, sf001).collect():
        e = exact[(r.Table, r.Column)]
        assert (r.Rows, r.Nulls) == (e.Rows, e.Nulls)
        assert abs(r.ApproxDistinct - e.Distinct) <= 0.05 * e.Distinct + 1e-9, (r.Table, r.Column)
    exact_unique = {}
    tables = load_tables(spark, sf001)
    from payaudit.functions import exprs as X
    for table, column in C.UNIQUE_COLUMNS:
        df = tables[table].filter(F.col(column).isNotNull())
        exact_unique[(C.BY_STORED[table].source, column)] = df.select(X.collation_key(column)).distinct().count()
    for r in jobs.approx_uniqueness_estimate(spark, sf001).collect():
        n = exact_unique[(r.Table, r.Column)]
        assert abs(r.ApproxDistinct - n) <= 0.05 * n


def test_amount_quantiles_rank_bounds(spark, sf001):
    pay = pd.read_parquet(f"{sf001}/payment.parquet")
    pay = pay[pay.Amount.notna()]
    for r in jobs.approx_amount_quantiles(spark, sf001).collect():
        grp = pay[pay.TransactionType.isna()] if r.TransactionType is None else pay[pay.TransactionType == r.TransactionType]
        amounts = sorted(grp.Amount)
        n = len(amounts)
        assert r.Payments == n
        for q, v in ((0.5, r.P50), (0.9, r.P90), (0.99, r.P99)):
            lo = sum(1 for a in amounts if a < v) + 1
            hi = sum(1 for a in amounts if a <= v)
            assert lo <= (q + 0.01) * n + 1 and hi >= (q - 0.01) * n - 1, (r.TransactionType, q)


def test_top_merchants_exact_counts(spark, sf001):
    pay = pd.read_parquet(f"{sf001}/payment.parquet")
    counts = pay.MerchantID.dropna().value_counts()
    got = jobs.approx_top_merchants(spark, sf001).collect()
    assert len(got) == min(20, len(counts))
    kth = sorted(counts.values, reverse=True)[19]
    for r in got:
        assert r.ApproxPayments == counts[r.MerchantID] and counts[r.MerchantID] >= kth


def test_sampled_rates_near_exact(spark, sf001):
    pay = pd.read_parquet(f"{sf001}/payment.parquet")
    n = len(pay)
    r1 = jobs.high_value_without_strong_auth(spark, sf001).select("TransactionID").distinct().count()
    rows = {r.Rule: r for r in jobs.sampled_audit_rates(spark, sf001, fraction=0.2).collect()}
    f = 0.2
    share = r1 / pay.TransactionID.nunique()
    bound = 4 * (share * (1 - share) / (f * n)) ** 0.5 + 1 / (f * n) + 0.01
    assert abs(rows["High-Value Transaction Auth"].Rate - share) <= bound
    again = {r.Rule: r for r in jobs.sampled_audit_rates(spark, sf001, fraction=0.2).collect()}
    assert again == rows


def test_approx_daily_active_customers(spark, sf001):
    want = duckdb_rows("""SELECT CAST(p.TransactionDate AS DATE), COUNT(*), COUNT(DISTINCT a.CustomerID)
                          FROM payment p JOIN bank_account a ON p.AccountID = a.AccountID GROUP BY 1""", sf001)
    exact = {k[0]: (k[1], k[2]) for k in want}
    for r in jobs.approx_daily_active_customers(spark, sf001).collect():
        n, d = exact[r.Day.isoformat() if r.Day else None]
        assert r.Payments == n and abs(r.ApproxCustomers - d) <= 0.05 * d


def test_incremental_report_matches_full_batch_rules(spark, sf001):
    rows = jobs.incremental_quality_report(spark, sf001).collect()
    assert len(rows) == 19
    got = {(r.Column, r.Check): r.Violations for r in rows}
    pay = pd.read_parquet(f"{sf001}/payment.parquet")
    day = pay[pay.TransactionDate.dt.date == pd.Timestamp("2025-03-30").date()]
    assert got[("Amount", "Null Check")] == int(day.Amount.isna().sum())
    listed = ["Online", "POS", "ATM", "Transfer", "Refund"]
    assert got[("TransactionType", "Allowed Values Check")] == int((day.TransactionType.notna() & ~day.TransactionType.isin(listed)).sum())
    counts = pay.TransactionID.value_counts()
    assert got[("TransactionID", "Primary Key Check")] == int(day.TransactionID.map(counts).gt(1).sum())
    merchants = set(pd.read_parquet(f"{sf001}/merchant.parquet").MerchantID)
    assert got[("MerchantID", "Foreign Key Integrity")] == int((day.MerchantID.notna() & ~day.MerchantID.isin(merchants)).sum())


def test_quarantine_splits_every_row_once(spark, sf001):
    tables = load_tables(spark, sf001)
    clean, quarantined = P.quarantine_invalid_payments(tables)
    total = tables["payment"].count()
    assert clean.count() + quarantined.count() == total
    reasons = Counter(x for r in quarantined.select("Reasons").collect() for x in r.Reasons)
    report = {(r.Column, r.Check): r.Violations for r in
              P.incremental_quality_report({**tables}, day="2025-03-30").collect()}
    assert reasons["orphan:MerchantID"] > 0 and all(":" in k for k in reasons)
    assert report  # the same rule set judged per day


def test_payment_ingest_stream_resumes(spark, sf001, scratch_dir):
    """Stream the payments in three file groups, stopping between them; the result equals the batch."""
    pay = spark.read.parquet(f"{sf001}/payment.parquet")
    ordered = pay.withColumn("_part", (F.monotonically_increasing_id() % 6).cast("int"))
    src = f"{scratch_dir}/incoming"
    tables = load_tables(spark, sf001)
    for group in ((0, 1), (2, 3), (4, 5)):
        for part in group:
            ordered.filter(F.col("_part") == part).drop("_part").coalesce(1).write.mode("append").parquet(src)
        stream = ST.payment_stream(spark, src, max_files_per_trigger=1)
        for q in ST.ingest_payments(stream, tables, f"{scratch_dir}/valid", f"{scratch_dir}/quarantine",
                                    f"{scratch_dir}/chk"):
            q.awaitTermination()
        ST.flag_high_value(ST.payment_stream(spark, src, 1), tables["auth_log"], f"{scratch_dir}/r1",
                           f"{scratch_dir}/chk-r1").awaitTermination()
    valid = spark.read.schema(C.PAYMENT.schema).parquet(f"{scratch_dir}/valid")
    clean, quarantined = P.quarantine_invalid_payments(tables)
    assert spark_rows(valid) == spark_rows(clean.dropDuplicates(["TransactionID"]))
    assert spark.read.parquet(f"{scratch_dir}/quarantine").count() == quarantined.count()
    r1 = spark.read.parquet(f"{scratch_dir}/r1")
    assert spark_rows(r1) == spark_rows(jobs.high_value_without_strong_auth(spark, sf001))


def test_payments_stay_in_place_while_their_references_are_checked(spark, sf0001):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if every table were large
    try:
        plan = P.judged_payments(load_tables(spark, sf0001))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("BroadcastHashJoin") == 5 and "Exchange hashpartitioning" not in plan


def test_ingest_drops_copies_of_earlier_micro_batches(spark, sf0001, scratch_dir):
    """Payments made up for the test: copies in one file and across files, a late valid form of an invalid one, no key."""
    tables = load_tables(spark, sf0001)
    known = {k: tables[t].agg(F.min(k)).first()[0] for t, k in (("bank_account", "AccountID"), ("merchant", "MerchantID"))}

    def payment(key, merchant=known["MerchantID"]):
        return {"TransactionID": key, "AccountID": known["AccountID"], "MerchantID": merchant, "Amount": Decimal(5), "Status": "Completed",
                "TransactionDate": dt.datetime(2025, 3, 1), "TransactionType": "POS", "RiskTag": "Low"}
    files = [[payment(1), payment(1), payment(2, -1), payment(None)], [payment(2), payment(3), payment(3, -1)], [payment(1), payment(3), payment(None)]]
    for rows in files:
        spark.createDataFrame(rows, C.PAYMENT.schema).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/in")
        for q in ST.ingest_payments(ST.payment_stream(spark, f"{scratch_dir}/in"), tables, f"{scratch_dir}/valid", f"{scratch_dir}/quarantine", f"{scratch_dir}/chk"):
            q.awaitTermination()
    valid = [r.TransactionID for r in spark.read.parquet(f"{scratch_dir}/valid").collect()]
    assert sorted(valid, key=str) == [1, 2, 3, None]
    assert sorted(tuple(r) for r in spark.read.parquet(f"{scratch_dir}/quarantine").select("TransactionID", F.concat_ws(",", "Reasons")).collect()) == [
        (2, "orphan:MerchantID"), (3, "orphan:MerchantID")]


def test_stream_counters_equal_batch(spark, sf001):
    counts = {r.Check: r.Violations for r in jobs.stream_audit_counts(spark, sf001).collect()}
    batch = {r.Check: r.Violations for r in jobs.audit_report(spark, sf001).collect()}
    assert counts == {k: batch[k] for k in counts}
    quality = {(r.Column, r.Check): r.Violations for r in jobs.stream_quality_counts(spark, sf001).collect()}
    assert len(quality) == 19
    tables = load_tables(spark, sf001)
    pk = tables["payment"].groupBy("TransactionID").count().filter("count > 1").agg(F.sum("count")).first()[0]
    assert quality[("TransactionID", "Primary Key Check")] == pk


def test_stream_daily_limit_keeps_like_windows_together(spark, scratch_dir):
    payment = "1L AS TransactionID, 1L AS AccountID, 1L AS AuthLogID, timestamp_ntz'2025-03-01 {}:30:00' AS TransactionDate, {} AS Amount"
    for hour, amount in (("12", "25000000.00"), ("14", "1000000.00")):
        spark.sql(f"SELECT {payment.format(hour, amount)}").write.mode("append").parquet(f"{scratch_dir}/in")
    tables = {"bank_account": spark.sql("SELECT 1L AS AccountID, 5L AS CustomerID"), "auth_log": spark.sql("SELECT 1L AS AuthLogID, 'Password' AS AuthType")}
    out = f"{scratch_dir}/out"
    ST.daily_limit_windows(ST.payment_stream(spark, f"{scratch_dir}/in"), tables, out, f"{scratch_dir}/checkpoint").awaitTermination()
    stored = spark.read.parquet(f"{out}/windows").select("CustomerID", F.inline("Windows")).select(F.hour("WindowStart"), "TotalAmount", "Hours").collect()
    assert sorted((hour, int(amount), hours) for hour, amount, hours in stored) == [(13, 25_000_000, 2), (15, 26_000_000, 22)]
    found = ST.daily_limit_breaches(spark, out).orderBy("WindowStart").collect()
    first = dt.datetime(2025, 2, 28, 13)
    assert [r.WindowStart for r in found] == [first + dt.timedelta(hours=h) for h in range(24)]
    assert [int(r.TotalAmount) for r in found] == [25_000_000] * 2 + [26_000_000] * 22


def test_stream_daily_limit_windows_equal_brute_force(spark, sf001):
    got = spark_rows(jobs.stream_daily_limit_windows(spark, sf001))
    want = duckdb_rows("""
        WITH hours AS (SELECT h FROM range(TIMESTAMP '2025-02-27 00:00:00', TIMESTAMP '2025-04-05 00:00:00',
                                           INTERVAL 1 HOUR) t(h)),
        logs AS (SELECT DISTINCT AuthLogID, AuthType FROM auth_log),
        rows AS (SELECT a.CustomerID, p.Amount, p.TransactionDate, l.AuthType FROM payment p
                 JOIN bank_account a ON p.AccountID = a.AccountID LEFT JOIN logs l ON p.AuthLogID = l.AuthLogID)
        SELECT h.h, r.CustomerID, SUM(r.Amount) FROM hours h
        JOIN rows r ON r.TransactionDate >= h.h AND r.TransactionDate < h.h + INTERVAL 24 HOUR
        GROUP BY 1, 2
        HAVING SUM(r.Amount) > 20000000 AND COUNT(*) FILTER (WHERE r.AuthType IN ('OTP', 'Biometric')) = 0""", sf001)
    assert got == want


def test_daily_run_gates_the_audit(spark, sf001, scratch_dir):
    tables = load_tables(spark, sf001)
    with pytest.raises(R.QualityGateError):
        D.daily_quality_audit_run(tables, f"{scratch_dir}/report.csv")
    schema = ("Ordinal int, Table string, Column string, Check string, Status string, "
              "Details string, Violations long")
    report = sinks.read_report(spark, f"{scratch_dir}/report.csv", schema)
    assert report.count() == 68
    first = spark_rows(report)
    run = D.daily_quality_audit_run(tables, f"{scratch_dir}/report.csv", raise_on_failure=False)
    assert not run.passed and run.rows.filter(F.col("Stage") == "audit").count() == 0
    again = sinks.read_report(spark, f"{scratch_dir}/report.csv", schema)
    assert spark_rows(again) == first


def test_daily_run_audits_clean_data(spark, sf0001, scratch_dir):
    tables = load_tables(spark, sf0001)
    clean = {name: df.limit(0) for name, df in tables.items()}
    run = D.daily_quality_audit_run(clean, f"{scratch_dir}/report.csv")
    assert run.passed
    rows = run.rows.orderBy("Ordinal").collect()
    assert [r.Stage for r in rows[-3:]] == ["audit"] * 3 and [r.Ordinal for r in rows[-3:]] == [69, 70, 71]


def test_append_retry_adds_nothing(spark, sf001):
    got = jobs.append_payment_batches(spark, sf001)
    src = spark.read.parquet(f"{sf001}/payment.parquet").withColumn("BatchDate", F.to_date("TransactionDate"))
    assert spark_rows(got) == spark_rows(src)


def test_merge_is_idempotent(spark, sf0001, scratch_dir):
    pay = spark.read.schema(C.PAYMENT.schema).parquet(f"{sf0001}/payment.parquet")
    table = sinks.KeyedTable(spark, f"{scratch_dir}/merge", "TransactionID", C.PAYMENT.schema)
    assert table.snapshot().count() == 0
    table.merge(pay.filter(F.col("TransactionID") % 2 == 0), 1)
    table.merge(pay, 2)
    once = spark_rows(table.snapshot())
    table.merge(pay, 2)
    assert spark_rows(table.snapshot()) == once == spark_rows(pay.dropDuplicates(["TransactionID"]))
    changed = pay.filter(F.col("TransactionID") < 10).withColumn("Status", F.lit("Declined"))
    table.merge(changed, 3)
    after = {r.TransactionID: r.Status for r in table.snapshot().collect()}
    assert all(after[t] == "Declined" for t in range(1, 10) if t in after)
    assert table.snapshot().count() == pay.select("TransactionID").distinct().count()


def test_surrogate_keys_continue_and_ignore_partitioning(spark, sf0001):
    pay = spark.read.parquet(f"{sf0001}/payment.parquet")
    first = K.assign_surrogate_keys(pay.filter(F.col("TransactionID") % 2 == 0), start=0)
    top = first.agg(F.max("NewID")).first()[0]
    second = K.assign_surrogate_keys(pay.filter(F.col("TransactionID") % 2 == 1), start=top)
    ids = sorted(r.NewID for r in first.unionByName(second).collect())
    assert ids == list(range(1, len(ids) + 1))
    shuffled = K.assign_surrogate_keys(pay.repartition(13), start=0)
    assert spark_rows(shuffled) == spark_rows(K.assign_surrogate_keys(pay.coalesce(1), start=0))


def test_link_auth_logs_changes_exactly_k_logs(spark, sf0001):
    logs = spark.read.parquet(f"{sf0001}/auth_log.parquet")
    pay = spark.read.parquet(f"{sf0001}/payment.parquet")
    linked = K.link_auth_logs(logs, pay, k=10, seed=3)
    assert linked.count() == logs.count()
    before = {r.AuthLogID: r.TransactionID for r in logs.collect()}
    changed = {r.AuthLogID for r in linked.collect() if r.TransactionID != before[r.AuthLogID]}
    assert len(changed) == 10
    payments = {r.TransactionID for r in pay.select("TransactionID").collect()}
    picked = {r.AuthLogID: r.TransactionID for r in linked.collect() if r.AuthLogID in changed}
    assert set(picked.values()) <= payments
    again = K.link_auth_logs(logs.repartition(7), pay.repartition(5), k=10, seed=3)
    assert spark_rows(again) == spark_rows(linked)


def test_tag_payment_risk_is_reproducible(spark, sf0001):
    a = jobs.tag_payment_risk(spark, sf0001)
    assert a.filter((F.col("Amount") > 10000000) & (F.col("RiskTag") != "High")).count() == 0
    assert a.filter((F.col("Amount") <= 10000000) & ~F.col("RiskTag").isin("Low", "Medium")).count() == 0
    tagged = {r.TransactionID: r.RiskTag for r in a.collect()}
    b = K.tag_payment_risk(spark.read.parquet(f"{sf0001}/payment.parquet").repartition(11))
    assert all(tagged[r.TransactionID] == r.RiskTag for r in b.collect())


def test_generators_respect_their_contract(spark, sf0001):
    tables = load_tables(spark, sf0001)
    customers = tables["bank_customer"]
    accounts = G.gen_accounts(customers, start=1, seed=5)
    per = accounts.groupBy("CustomerID").count().agg(F.min("count"), F.max("count")).first()
    assert per[0] >= 1 and per[1] <= 3
    ids = sorted(r.AccountID for r in accounts.collect())
    assert ids == list(range(1, len(ids) + 1))
    assert accounts.select("AccountNumber").distinct().count() == len(ids)
    assert accounts.filter(~F.col("AccountNumber").rlike(r"^[0-9]{16}$")).count() == 0
    assert accounts.filter(~F.col("Status").isin("Active", "Frozen")).count() == 0
    assert accounts.filter((F.col("Balance") < Decimal("100000")) | (F.col("Balance") > Decimal("50000000"))).count() == 0
    cards = G.gen_cards(accounts, start=1, seed=5)
    assert cards.groupBy("AccountID").count().agg(F.max("count")).first()[0] <= 2
    assert cards.filter(~F.col("CVV").rlike(r"^[0-9]{3}$")).count() == 0
    devices = G.gen_devices(customers, start=1, seed=5)
    assert devices.select("DeviceFingerprint").distinct().count() == devices.count()
    assert devices.filter(~F.col("DeviceFingerprint").rlike(r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$")).count() == 0
    logs = G.gen_auth_logs(customers, devices, n=40, start=100, seed=5)
    assert sorted(r.AuthLogID for r in logs.collect()) == list(range(100, 140))
    assert logs.filter(F.col("TransactionID").isNotNull()).count() == 0
    pay = G.gen_transactions(accounts, tables["merchant"], cards, devices, logs, n=200, seed=5)
    assert pay.count() == 200
    assert pay.filter((F.col("Amount") > 10000000) != (F.col("RiskTag") == "High")).count() == 0
    assert pay.join(accounts, "AccountID", "left_anti").count() == 0
    alerts = G.gen_fraud_alerts(customers, pay, devices, logs, n=30, seed=5)
    assert alerts.count() == 30 and alerts.filter((F.col("RiskScore") < 0) | (F.col("RiskScore") > 100)).count() == 0
    again = G.gen_transactions(accounts.repartition(5), tables["merchant"], cards.repartition(3), devices, logs, n=200, seed=5)
    assert spark_rows(again) == spark_rows(pay)


def test_generated_batch_passes_the_extended_report(spark, sf0001, scratch_dir):
    empty = {t.stored: spark.createDataFrame([], t.schema) for t in C.TABLES}
    batch = D.generate_daily_batch(empty, scale=2, seed=11)
    D.append_daily_batch(batch, f"{scratch_dir}/bank", "1")
    written = D.read_batched_tables(spark, f"{scratch_dir}/bank")
    report = R.quality_report(written, extended=True).collect()
    failed = [(r.Table, r.Column, r.Check, r.Violations) for r in report if r.Status == "FAIL"]
    assert failed == []
    assert written["payment"].count() == 100 and written["bank_customer"].count() == 20
    linked = written["auth_log"].filter(F.col("TransactionID").isNotNull()).count()
    assert 1 <= linked <= 20


def test_connected_components_match_union_find(spark):
    edges = [(1, 2), (2, 3), (4, 5), (6, 6), (7, 8), (8, 9), (9, 7), (10, 3)]
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r.node: r.component for r in connected_components(df).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in edges:
        if a != b:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    want = {n: min(m for m in parent if find(m) == find(n)) for n in parent}
    assert got == want


def test_shared_device_groups(spark, sf0001):
    rows = jobs.shared_device_customer_groups(spark, sf0001).collect()
    assert all(r.GroupSize >= 2 and r.GroupID <= r.CustomerID for r in rows)
    sizes = Counter(r.GroupID for r in rows)
    assert all(sizes[r.GroupID] == r.GroupSize for r in rows)



def test_shared_device_groups_match_union_find(spark, sf001):
    pay = pd.read_parquet(f"{sf001}/payment.parquet")
    acc = pd.read_parquet(f"{sf001}/bank_account.parquet")[["AccountID", "CustomerID"]]
    dev = pd.read_parquet(f"{sf001}/device.parquet")[["DeviceID", "CustomerID"]].rename(columns={"CustomerID": "owner"})
    logs = pd.read_parquet(f"{sf001}/auth_log.parquet")[["CustomerID", "DeviceID"]]
    paid = pay[["AccountID", "DeviceID"]].dropna().merge(acc, on="AccountID").merge(dev, on="DeviceID")
    logged = logs.dropna().merge(dev, on="DeviceID")
    edges = pd.concat([paid[["CustomerID", "owner"]], logged[["CustomerID", "owner"]]]).dropna()
    edges = edges[edges.CustomerID != edges.owner]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in zip(edges.CustomerID.astype("int64"), edges.owner.astype("int64")):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for n in list(parent):
        members.setdefault(find(n), []).append(n)
    want = {n: (min(ms), len(ms)) for ms in members.values() if len(ms) >= 2 for n in ms}
    got = {r.CustomerID: (r.GroupID, r.GroupSize) for r in jobs.shared_device_customer_groups(spark, sf001).collect()}
    assert got == want


def test_batch_keyed_streams_resume_without_double_counting(spark, sf001, scratch_dir):
    """Counters and windows fed in two stops equal one pass over the whole table.

    The payment file is cut into four consecutive chunks, and the last one, with the payments dated
    furthest ahead, arrives first.
    """
    import pyarrow.parquet as pq
    whole = pq.read_table(f"{sf001}/payment.parquet")
    step = -(-whole.num_rows // 4)
    src = f"{scratch_dir}/incoming"
    os.makedirs(src)
    tables = load_tables(spark, sf001)
    for group in ((3, 2), (1, 0)):
        for p in group:
            pq.write_table(whole.slice(p * step, step), f"{src}/part-{p}.parquet")
        ST.count_payment_rules(ST.payment_stream(spark, src, 1), tables, f"{scratch_dir}/rules",
                               f"{scratch_dir}/chk-rules").awaitTermination()
        ST.count_audit_rows(ST.payment_stream(spark, src, 1), tables, f"{scratch_dir}/audit",
                            f"{scratch_dir}/chk-audit").awaitTermination()
        ST.daily_limit_windows(ST.payment_stream(spark, src, 1), tables, f"{scratch_dir}/windows",
                               f"{scratch_dir}/chk-windows").awaitTermination()
    rules = spark_rows(ST.payment_rule_counts_so_far(spark, f"{scratch_dir}/rules"))
    assert rules == spark_rows(jobs.stream_quality_counts(spark, sf001))
    audit = spark_rows(ST.audit_counts_so_far(spark, f"{scratch_dir}/audit"))
    assert audit == spark_rows(jobs.stream_audit_counts(spark, sf001))
    windows = spark_rows(ST.daily_limit_breaches(spark, f"{scratch_dir}/windows"))
    assert windows == spark_rows(jobs.stream_daily_limit_windows(spark, sf001))


def test_choose_existing_with_and_without_gaps(spark):
    rows = spark.range(0, 3000).withColumnRenamed("id", "i")
    for keys in ([5, 9, 100, 101], [7, 8, 9, 10]):
        parents = spark.createDataFrame([(k,) for k in keys] + [(keys[0],), (None,)], "k long")
        got = K.choose_existing(rows, parents, "k", "pick", F.xxhash64("i")).collect()
        counts = Counter(r.pick for r in got)
        assert set(counts) == set(keys) and len(got) == 3000
        assert min(counts.values()) > 600
    empty = spark.createDataFrame([], "k long")
    assert K.choose_existing(rows, empty, "k", "pick", F.xxhash64("i")).filter("pick IS NOT NULL").count() == 0


def test_generated_batch_audit_rates_follow_the_draws(spark):
    """About 0.8 x 2/3 of generated payments break the high-value rule and 1/2 x 2/3 the device rule."""
    empty = {t.stored: spark.createDataFrame([], t.schema) for t in C.TABLES}
    batch = D.generate_daily_batch(empty, scale=60, seed=21)
    n = batch["payment"].count()
    assert n == 3000
    high = jobs.A.high_value_without_auth(batch).select("TransactionID").distinct().count() / n
    device = jobs.A.unverified_device_usage(batch).count() / n
    assert abs(high - 0.8 * 2 / 3) < 0.04 and abs(device - 0.5 * 2 / 3) < 0.04


def test_watermarked_daily_spend_finalizes_past_days(spark, sf001):
    got = {norm_row(r)[:2]: norm_row(r)[2:] for r in jobs.stream_daily_spend_watermarked(spark, sf001).collect()}
    want = duckdb_rows("""SELECT a.CustomerID, CAST(p.TransactionDate AS DATE), COUNT(*), SUM(p.Amount)
                          FROM payment p JOIN bank_account a ON p.AccountID = a.AccountID
                          WHERE p.TransactionDate IS NOT NULL GROUP BY 1, 2""", sf001)
    exact = {(k[0], k[1]): (k[2], k[3]) for k in want}
    assert got and all(exact[k] == v for k, v in got.items())
    assert min(d for _, d in got) == "2025-03-01"


def test_append_batch_retry_replaces_its_batch(spark, sf0001, scratch_dir):
    pay = spark.read.schema(C.PAYMENT.schema).parquet(f"{sf0001}/payment.parquet")
    first, second = pay.filter("TransactionID % 2 = 0"), pay.filter("TransactionID % 2 = 1")
    sinks.append_batch(first, f"{scratch_dir}/t", "1")
    sinks.append_batch(second, f"{scratch_dir}/t", "2")
    sinks.append_batch(first, f"{scratch_dir}/t", "1")
    back = spark.read.parquet(f"{scratch_dir}/t").drop("batch_id")
    assert spark_rows(back.select(*C.PAYMENT.names)) == spark_rows(pay)


def test_ingest_restart_without_new_files_adds_nothing(spark, sf0001, scratch_dir):
    import pyarrow.parquet as pq
    src = f"{scratch_dir}/incoming"
    os.makedirs(src)
    pq.write_table(pq.read_table(f"{sf0001}/payment.parquet"), f"{src}/part-0.parquet")
    tables = load_tables(spark, sf0001)
    counts = []
    for _ in range(2):
        for q in ST.ingest_payments(ST.payment_stream(spark, src), tables, f"{scratch_dir}/valid",
                                    f"{scratch_dir}/quarantine", f"{scratch_dir}/chk"):
            q.awaitTermination()
        counts.append((spark.read.parquet(f"{scratch_dir}/valid").count(),
                       spark.read.parquet(f"{scratch_dir}/quarantine").count()))
    assert counts[0] == counts[1] and counts[0][0] > 0


def test_command_line_runs_a_job_and_gates(spark, sf0001, scratch_dir):
    from payaudit.__main__ import job_names, main
    assert {"quality_report", "audit_report", "daily_quality_audit_run"} < set(job_names())
    assert main(["audit_report", sf0001, "--out", f"{scratch_dir}/audit"], spark=spark) == 0
    assert spark.read.parquet(f"{scratch_dir}/audit").count() == 3
    for _ in range(2):  # a second run replaces the report and the rows of the first
        assert main(["daily_quality_audit_run", sf0001, "--set", f"report_path={scratch_dir}/report",
                     "--out", f"{scratch_dir}/run"], spark=spark) == 1
    assert spark.read.parquet(f"{scratch_dir}/run").count() == 68
    assert spark.read.option("header", True).csv(f"{scratch_dir}/report").count() == 68
