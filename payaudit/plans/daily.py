"""The daily job: quality report written and gated, then the payment audit; and the daily batch.

The quality report is computed once and kept on the driver: it has one row per rule (68), so its
size is fixed by the contract, not by the data. It is written as CSV before the gate, so a failed
run still leaves its report behind.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payaudit import contract as C
from payaudit.operators import generate as G
from payaudit.operators import keys as K
from payaudit.operators.violations import refuse_off_list
from payaudit.plans import reports as R
from payaudit.sources import sinks
from payaudit.sources.tables import conform

RUN_SCHEMA = T.StructType([
    T.StructField("Stage", T.StringType()), T.StructField("Ordinal", T.IntegerType()),
    T.StructField("Table", T.StringType()), T.StructField("Column", T.StringType()),
    T.StructField("Check", T.StringType()), T.StructField("Status", T.StringType()),
    T.StructField("Details", T.StringType()), T.StructField("Violations", T.LongType()),
])


@dataclass
class DailyRun:
    rows: DataFrame  # the run's report rows: Stage, Ordinal, Table, Column, Check, Status, Details, Violations
    passed: bool  # False when a quality rule failed (the audit did not run)
    report_path: str


def daily_quality_audit_run(tables: Mapping[str, DataFrame], report_path: str, as_of: str = C.DEFAULT_AS_OF,
                            raise_on_failure: bool = True, fail_on_audit: bool = False) -> DailyRun:
    """Quality report, written to `report_path`, then the audit when no quality rule fails.

    With `raise_on_failure`, a quality failure raises QualityGateError after the report is written;
    otherwise the returned run has passed=False and only the quality rows. Audit findings raise
    only with `fail_on_audit`. Rerunning gives the same report and overwrites the same file.
    """
    spark = next(iter(tables.values())).sparkSession
    quality = R.write_quality_report(R.quality_report(tables), report_path).collect()
    rows = [("quality", r.Ordinal, r.Table, r.Column, r.Check, r.Status, r.Details, r.Violations) for r in quality]
    failed = [r.asDict() for r in quality if r.Status == "FAIL"]
    if failed:
        if raise_on_failure:
            raise R.QualityGateError(failed, report_path)
        return DailyRun(spark.createDataFrame(rows, RUN_SCHEMA), False, report_path)
    audit = R.audit_report(tables, as_of=as_of).collect()
    rows += [("audit", len(quality) + i + 1, None, None, a.Check, a.Status, a.Details, a.Violations)
             for i, a in enumerate(audit)]
    if fail_on_audit and any(a.Status == "FAIL" for a in audit):
        raise R.AuditFailedError(", ".join(a.Details for a in audit if a.Status == "FAIL"))
    return DailyRun(spark.createDataFrame(rows, RUN_SCHEMA), True, report_path)


def _next_key(df: DataFrame, key: str) -> int:
    """One past the largest key issued (1 for an empty table)."""
    top = df.agg(F.max(key)).first()[0]
    return int(top or 0) + 1


def generate_daily_batch(tables: Mapping[str, DataFrame], scale: int = 1, seed: int = 7,
                         as_of: str = C.DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """One day's related synthetic rows for all eight tables, keys continuing after the existing ones.

    At scale 1 the batch has 10 customers and merchants, 20 authentication logs, 50 payments and
    10 alerts, as the source job does; counts grow linearly with `scale`. Authentication logs are
    built unlinked, then half of the first batch (at most 10 per scale unit) are pointed at this
    batch's payments, closing the payment/authentication cycle before anything is written.
    """
    spark = next(iter(tables.values())).sparkSession
    customers = G.gen_customers(spark, 10 * scale, _next_key(tables["bank_customer"], "CustomerID"), seed, as_of)
    merchants = G.gen_merchants(spark, 10 * scale, _next_key(tables["merchant"], "MerchantID"), seed)
    accounts = G.gen_accounts(customers, _next_key(tables["bank_account"], "AccountID"), seed, as_of)
    cards = G.gen_cards(accounts, _next_key(tables["card"], "CardID"), seed, as_of)
    devices = G.gen_devices(customers, _next_key(tables["device"], "DeviceID"), seed, as_of)
    logs = G.gen_auth_logs(customers, devices, 20 * scale, _next_key(tables["auth_log"], "AuthLogID"), seed, as_of)
    payments = G.gen_transactions(accounts, merchants, cards, devices, logs, 50 * scale,
                                  _next_key(tables["payment"], "TransactionID"), seed, as_of)
    linked = K.link_auth_logs(logs, payments, k=10 * scale, seed=seed)
    alerts = G.gen_fraud_alerts(customers, payments, devices, linked, 10 * scale,
                                _next_key(tables["fraud_alert"], "AlertID"), seed, as_of)
    return {"bank_customer": customers, "bank_account": accounts, "card": cards, "merchant": merchants,
            "device": devices, "auth_log": linked, "payment": payments, "fraud_alert": alerts}


def append_daily_batch(batch: Mapping[str, DataFrame], target: str, batch_id: str) -> None:
    """Write a generated batch to all eight tables under `target`, partitioned by batch_id.

    A retried batch replaces its own partition. Run checks only after all eight writes return:
    Parquet has no multi-table commit. A value outside its column's list stops the write.
    """
    for name, df in batch.items():
        sinks.append_batch(refuse_off_list(df, C.BY_STORED[name]), f"{target.rstrip('/')}/{name}", batch_id)


def read_batched_tables(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """The eight tables written by append_daily_batch, all batches, with declared types."""
    return {t.stored: conform(spark.read.parquet(f"{target.rstrip('/')}/{t.stored}"), t) for t in C.TABLES}
