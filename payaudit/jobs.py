"""Ready-to-run jobs: each reads the banking tables under a folder and returns its result.

Every job takes a SparkSession and the folder holding the eight tables (one Parquet file or folder
per table, named as stored: bank_customer, bank_account, card, merchant, device, auth_log,
payment, fraud_alert). Jobs that write tables put them in a fresh folder below the cluster's
shared checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payaudit import contract as C
from payaudit.operators import audit as A
from payaudit.operators import checks as Q
from payaudit.operators import encryption as EN
from payaudit.operators import generate as G
from payaudit.operators import keys as K
from payaudit.operators import profile as PR
from payaudit.operators import references as RF
from payaudit.operators import versions as VS
from payaudit.operators import violations as V
from payaudit.operators.joins import union_all
from payaudit.plans import alerts as AL
from payaudit.plans import daily as D
from payaudit.plans import duplicates as DU
from payaudit.plans import explain as E
from payaudit.plans import maintained as M
from payaudit.plans import payments as P
from payaudit.plans import publish as PB
from payaudit.plans import repair as RP
from payaudit.plans import reports as R
from payaudit.plans import shared_devices as S
from payaudit.plans import units as U
from payaudit.sources import sinks
from payaudit.sources.tables import conform_all, load_tables, table_path
from payaudit.sources.workspace import new_table_dir
from payaudit.streaming import payments as ST

ALL = None


def _tables(spark: SparkSession, path: str, *names: str) -> dict[str, DataFrame]:
    return load_tables(spark, path, names or ALL)


# Quality checks -----------------------------------------------------------------------------------

def null_check(spark: SparkSession, path: str) -> DataFrame:
    return Q.null_check(_tables(spark, path))


def uniqueness_check(spark: SparkSession, path: str) -> DataFrame:
    return Q.uniqueness_check(_tables(spark, path, "bank_customer", "bank_account", "card", "device"))


def cccd_format_check(spark: SparkSession, path: str) -> DataFrame:
    return Q.format_check(_tables(spark, path, "bank_customer"))


def foreign_key_check(spark: SparkSession, path: str) -> DataFrame:
    return Q.foreign_key_check(_tables(spark, path))


def allowed_values_check(spark: SparkSession, path: str) -> DataFrame:
    return Q.allowed_values_check(_tables(spark, path))


def risk_score_range_check(spark: SparkSession, path: str) -> DataFrame:
    return Q.range_check(_tables(spark, path, "merchant", "fraud_alert"))


def primary_key_check(spark: SparkSession, path: str) -> DataFrame:
    return Q.primary_key_check(_tables(spark, path))


def width_check(spark: SparkSession, path: str) -> DataFrame:
    return Q.width_check(load_tables(spark, path, declared=False))


def quality_report(spark: SparkSession, path: str, report_path: str | None = None) -> DataFrame:
    """The 68-rule report, also written as CSV with a header: to `report_path`, in the place of an earlier report, or to a fresh folder."""
    report = R.quality_report(_tables(spark, path))
    return R.write_quality_report(report, report_path or f"{new_table_dir(spark, 'quality-report')}/report.csv")


def quality_report_extended(spark: SparkSession, path: str) -> DataFrame:
    """Reads the tables as stored once; they serve every rule when they already have the declared types."""
    stored = load_tables(spark, path, declared=False)
    return R.quality_report(conform_all(stored), extended=True, stored=stored)


def failed_quality_checks(spark: SparkSession, path: str) -> DataFrame:
    return R.failed_checks(R.quality_report(_tables(spark, path)))


def explain_failed_checks(spark: SparkSession, path: str) -> DataFrame:
    return E.explain_failed_checks(_tables(spark, path))


def discover_foreign_keys(spark: SparkSession, path: str) -> DataFrame:
    return RF.discover_foreign_keys(_tables(spark, path))


# Offending rows ------------------------------------------------------------------------------------

def null_violation_rows(spark: SparkSession, path: str) -> DataFrame:
    return V.null_violation_rows(_tables(spark, path))


def duplicate_unique_values(spark: SparkSession, path: str) -> DataFrame:
    return V.duplicate_unique_values(_tables(spark, path, "bank_customer", "bank_account", "card", "device"))


def invalid_cccd_rows(spark: SparkSession, path: str) -> DataFrame:
    return V.invalid_cccd_rows(_tables(spark, path, "bank_customer")["bank_customer"])


def orphan_foreign_key_rows(spark: SparkSession, path: str) -> DataFrame:
    return V.orphan_foreign_key_rows(_tables(spark, path))


def off_list_values(spark: SparkSession, path: str) -> DataFrame:
    return V.off_list_values(_tables(spark, path))


def normalize_listed_values(spark: SparkSession, path: str) -> DataFrame:
    return V.normalize_listed_values(_tables(spark, path))


def out_of_range_risk_scores(spark: SparkSession, path: str) -> DataFrame:
    return V.out_of_range_risk_scores(_tables(spark, path, "merchant", "fraud_alert"))


def duplicate_primary_keys(spark: SparkSession, path: str) -> DataFrame:
    return V.duplicate_primary_keys(_tables(spark, path))


def over_width_values(spark: SparkSession, path: str) -> DataFrame:
    return V.over_width_values(load_tables(spark, path, declared=False))


# Audit -------------------------------------------------------------------------------------------

def high_value_without_strong_auth(spark: SparkSession, path: str) -> DataFrame:
    return A.high_value_without_auth(_tables(spark, path, "payment", "auth_log"))


def unverified_device_payments(spark: SparkSession, path: str) -> DataFrame:
    return A.unverified_device_usage(_tables(spark, path, "payment", "device"))


def daily_limit_without_strong_auth(spark: SparkSession, path: str, as_of: str = C.DEFAULT_AS_OF) -> DataFrame:
    return A.daily_limit_without_auth(
        _tables(spark, path, "payment", "bank_account", "bank_customer", "auth_log"), as_of=as_of)


def audit_report(spark: SparkSession, path: str, as_of: str = C.DEFAULT_AS_OF) -> DataFrame:
    return R.audit_report(_tables(spark, path, "payment", "auth_log", "device", "bank_account", "bank_customer"),
                          as_of=as_of)


def risk_tag_mismatch(spark: SparkSession, path: str) -> DataFrame:
    return A.risk_tag_mismatch(_tables(spark, path, "payment")["payment"])


def card_account_mismatch(spark: SparkSession, path: str) -> DataFrame:
    return A.card_account_mismatch(_tables(spark, path, "payment", "card"))


def device_owner_mismatch(spark: SparkSession, path: str) -> DataFrame:
    return A.device_owner_mismatch(_tables(spark, path, "payment", "bank_account", "device"))


def auth_log_owner_mismatch(spark: SparkSession, path: str) -> DataFrame:
    return A.auth_log_owner_mismatch(_tables(spark, path, "payment", "bank_account", "auth_log"))


# Payment views -------------------------------------------------------------------------------------

def customer_audit_summary(spark: SparkSession, path: str, as_of: str = C.DEFAULT_AS_OF) -> DataFrame:
    return P.customer_audit_summary(_tables(spark, path), as_of=as_of)


def merchant_audit_summary(spark: SparkSession, path: str) -> DataFrame:
    return P.merchant_audit_summary(_tables(spark, path, "payment", "auth_log", "device"))


def unalerted_audit_violations(spark: SparkSession, path: str) -> DataFrame:
    return P.unalerted_audit_violations(_tables(spark, path, "payment", "auth_log", "device", "fraud_alert"))


def incremental_quality_report(spark: SparkSession, path: str, day: str = "2025-03-30") -> DataFrame:
    return P.incremental_quality_report(_tables(spark, path), day=day)


def payment_quality_by_day(spark: SparkSession, path: str) -> DataFrame:
    return P.payment_quality_by_day(_tables(spark, path))


def audit_counts_by_day(spark: SparkSession, path: str) -> DataFrame:
    return P.audit_counts_by_day(_tables(spark, path, "payment", "auth_log", "device"))


def daily_limit_replay(spark: SparkSession, path: str) -> DataFrame:
    return P.daily_limit_replay(_tables(spark, path, "payment", "bank_account", "bank_customer", "auth_log"))


def customer_daily_spend(spark: SparkSession, path: str) -> DataFrame:
    return P.customer_daily_spend(_tables(spark, path, "payment", "bank_account", "auth_log"))


def quarantine_invalid_payments(spark: SparkSession, path: str) -> DataFrame:
    """Judges every payment once and writes them by outcome (clean or quarantined); returns the quarantined rows."""
    judged = P.judged_payments(_tables(spark, path))
    target = new_table_dir(spark, "quarantine")
    sinks.write_table(judged, target, "Outcome")
    return spark.read.schema(judged.schema).parquet(target).filter(F.col("Outcome") == "quarantined").drop("Outcome")


def deduplicate_payments(spark: SparkSession, path: str) -> DataFrame:
    target = new_table_dir(spark, "deduplicated-payments")
    sinks.write_table(P.deduplicate_payments(_tables(spark, path, "payment")["payment"]), target)
    return spark.read.schema(C.PAYMENT.schema).parquet(target)


def payment_audit_mart(spark: SparkSession, path: str) -> DataFrame:
    """Writes the mart partitioned by payment day and returns it read back."""
    mart = P.payment_audit_mart(_tables(spark, path))
    target = new_table_dir(spark, "payment-audit-mart")
    sinks.write_table(mart.withColumn("PaymentDay", F.to_date("TransactionDate")), target, "PaymentDay")
    return spark.read.parquet(target).select(*mart.columns)


def shared_device_customer_groups(spark: SparkSession, path: str) -> DataFrame:
    return S.shared_device_customer_groups(_tables(spark, path, "payment", "bank_account", "device", "auth_log"))


# Alerts and units -----------------------------------------------------------------------------------

def payment_velocity_by_device(spark: SparkSession, path: str) -> DataFrame:
    return AL.payment_velocity_by_device(_tables(spark, path, "payment")["payment"])


def alert_coverage_by_rule(spark: SparkSession, path: str) -> DataFrame:
    return AL.alert_coverage_by_rule(_tables(spark, path))


def raise_fraud_alerts(spark: SparkSession, path: str, as_of: str = C.DEFAULT_AS_OF, target: str | None = None) -> DataFrame:
    """Appends the new alerts to the alert table at `target`, and violations without a customer to a table beside it; returns the new alerts.

    `target` may be the fraud_alert table that is read, so that the next run goes on from there. By default the
    stored and the new alerts go to a fresh folder. A table that is there already is only added to.
    """
    t = _tables(spark, path)
    if target is None:
        target = f"{new_table_dir(spark, 'fraud-alerts')}/fraud_alert"
        sinks.write_table(t["fraud_alert"], target)
    alerts, ownerless = AL.new_fraud_alerts(t | {"fraud_alert": spark.read.schema(C.FRAUD_ALERT.schema).parquet(target)}, as_of)
    alerts = alerts.checkpoint()  # its rows must not change as the table that they are drawn from grows
    ownerless.write.mode("append").parquet(f"{target.rstrip('/')}-without-customer")
    alerts.write.mode("append").parquet(target)
    return alerts


def match_duplicate_customers(spark: SparkSession, path: str) -> DataFrame:
    return DU.match_duplicate_customers(_tables(spark, path, "bank_customer")["bank_customer"])


def load_customer_units(spark: SparkSession, path: str) -> DataFrame:
    """Writes the rows of accepted customers to four tables; returns the verdict on every customer."""
    rows = U.customer_rows(_tables(spark, path, *[t.stored for t in U.UNIT_TABLES]))
    target = new_table_dir(spark, "customer-units")
    sinks.write_table(U.judge_customer_units(rows), f"{target}/verdicts")
    verdicts = spark.read.parquet(f"{target}/verdicts")
    accepted = verdicts.filter("Written").select(F.col("CustomerID").alias("unit"))
    for name, df in rows.items():
        sinks.write_table(df.join(accepted, "unit", "left_semi").drop("unit"), f"{target}/{name}")
    return verdicts


def publish_consistent_tables(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """Writes the part of all tables that breaks no declared rule below `target` (or a fresh folder); returns the removed keys."""
    tables = load_tables(spark, path, declared=False)
    target = target or new_table_dir(spark, "published")
    sinks.write_table(PB.removed_keys(tables), f"{target}/removed_keys")
    removed = spark.read.parquet(f"{target}/removed_keys")
    for t in C.TABLES:
        sinks.write_table(PB.without_removed(tables[t.stored], t, removed), table_path(target, t))
    return removed


def repair_tables(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """Writes the repaired tables below `target` (or a fresh folder); returns every changed value."""
    tables = _tables(spark, path)
    target = target or new_table_dir(spark, "repaired")
    changes = []
    for t in C.TABLES:
        rows = RP.repaired_rows(tables, t).checkpoint()
        sinks.write_table(rows.drop("changes"), table_path(target, t))
        changes.append(rows.select(F.lit(t.source).alias("Table"), F.col(t.key).cast("long").alias("Key"), F.inline("changes")))
    return union_all(changes)


def _repaired_version(spark: SparkSession, path: str) -> str:
    target = new_table_dir(spark, "repaired")
    repair_tables(spark, path, target)
    return target


def compare_table_versions(spark: SparkSession, path: str, newer: str | None = None) -> DataFrame:
    """Every changed key of all tables between `path` and `newer`, which is by default what `repair_tables` makes of them."""
    before, after = _tables(spark, path), _tables(spark, newer or _repaired_version(spark, path))
    return union_all([VS.changed_keys(VS.row_changes(before[t.stored], after[t.stored], t.key), t) for t in C.TABLES])


def maintain_quality_report(spark: SparkSession, path: str, newer: str | None = None, folder: str | None = None) -> DataFrame:
    """The extended report of the tables under `newer`, by default the repaired ones, from that of `path` and what changed.

    The report's counts stay in `folder` (or a fresh one), for further changes.
    """
    before, after = _tables(spark, path), _tables(spark, newer or _repaired_version(spark, path))
    report = M.MaintainedReport(spark, folder or new_table_dir(spark, "maintained-report"))
    report.apply({name: rows.withColumn(VS.CHANGE, F.lit(1)) for name, rows in before.items()}, batch=0)
    report.apply({t.stored: VS.row_changes(before[t.stored], after[t.stored], t.key).checkpoint() for t in C.TABLES}, batch=1)
    return report.report()


def encrypt_sensitive_columns(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """Writes the four tables that hold secrets, with these encrypted, below `target` (or a fresh folder); returns the encrypted values.

    The secret is read from the environment variable PAYAUDIT_SECRET. Without one, a random secret is used
    and forgotten, so the values can never be restored.
    """
    cipher = EN.Cipher(spark, os.environ.get("PAYAUDIT_SECRET") or secrets.token_hex(32))
    target = target or new_table_dir(spark, "encrypted")
    for name, rows in EN.encrypted_tables(_tables(spark, path, *EN.SENSITIVE), cipher).items():
        sinks.write_table(rows, table_path(target, name))
    return EN.encrypted_values(_tables(spark, target, *EN.SENSITIVE))


# Profiles and estimates -------------------------------------------------------------------------------

def column_profile(spark: SparkSession, path: str) -> DataFrame:
    return PR.column_profile(_tables(spark, path))


def approx_column_profile(spark: SparkSession, path: str) -> DataFrame:
    return PR.approx_column_profile(_tables(spark, path))


def approx_uniqueness_estimate(spark: SparkSession, path: str) -> DataFrame:
    return PR.approx_uniqueness_estimate(_tables(spark, path, "bank_customer", "bank_account", "card", "device"))


def approx_amount_quantiles(spark: SparkSession, path: str) -> DataFrame:
    return PR.approx_amount_quantiles(_tables(spark, path, "payment")["payment"])


def approx_top_merchants(spark: SparkSession, path: str, k: int = 20) -> DataFrame:
    return PR.top_merchants(_tables(spark, path, "payment")["payment"], k)


def approx_daily_active_customers(spark: SparkSession, path: str) -> DataFrame:
    return PR.approx_daily_active_customers(_tables(spark, path, "payment", "bank_account"))


def sampled_audit_rates(spark: SparkSession, path: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    return PR.sampled_audit_rates(_tables(spark, path, "payment", "auth_log", "device"), fraction, seed)


# Keys, updates and table writes -------------------------------------------------------------------------

def tag_payment_risk(spark: SparkSession, path: str, seed: int = 7) -> DataFrame:
    return K.tag_payment_risk(_tables(spark, path, "payment")["payment"], seed=seed)


def link_auth_logs(spark: SparkSession, path: str, k: int = 10, seed: int = 7) -> DataFrame:
    t = _tables(spark, path, "auth_log", "payment")
    return K.link_auth_logs(t["auth_log"], t["payment"], k=k, seed=seed)


def apply_auth_log_links(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """Writes the updated authentication logs and returns them read back.

    They take the place of the table at `target`, which may be the one read, or go to a fresh folder.
    """
    t = _tables(spark, path, "auth_log", "payment")
    target = target or new_table_dir(spark, "auth-log-links")
    sinks.replace_table(K.auth_log_links_from_payments(t["auth_log"], t["payment"]), target)
    return spark.read.schema(C.AUTH_LOG.schema).parquet(target)


def assign_surrogate_keys(spark: SparkSession, path: str, start: int = 0) -> DataFrame:
    return K.assign_surrogate_keys(_tables(spark, path, "payment")["payment"], start)


def append_payment_batches(spark: SparkSession, path: str, retry_day: str = "2025-03-15") -> DataFrame:
    """Writes every daily batch once, then the batch of `retry_day` again; returns the table."""
    payments = sinks.day_batches(_tables(spark, path, "payment")["payment"])
    target = new_table_dir(spark, "payment-batches")
    sinks.write_batches(payments, target, "BatchDate")
    sinks.write_batches(payments.filter(F.col("BatchDate") == F.lit(retry_day).cast("date")), target, "BatchDate")
    schema = C.PAYMENT.schema.add("BatchDate", "date")
    return spark.read.schema(schema).parquet(target)


def merge_payment_batches(spark: SparkSession, path: str) -> DataFrame:
    """Merges each day's payments, in day order (undated last), into a keyed table; returns it.

    Every day's batch lands in the table's change log at once; the day orders the batches.
    """
    payments = _tables(spark, path, "payment")["payment"]
    order = F.coalesce(F.unix_date(F.to_date("TransactionDate")).cast("long"), F.lit(2**62))
    table = sinks.KeyedTable(spark, new_table_dir(spark, "payment-merge"), "TransactionID", C.PAYMENT.schema)
    table.merge_batches(payments.withColumn("_day", order), "_day")
    return table.snapshot()


# Generators ---------------------------------------------------------------------------------------

def gen_accounts(spark: SparkSession, path: str, start: int = 1, seed: int = 7,
                 as_of: str = C.DEFAULT_AS_OF) -> DataFrame:
    return G.gen_accounts(_tables(spark, path, "bank_customer")["bank_customer"], start, seed, as_of)


def gen_cards(spark: SparkSession, path: str, start: int = 1, seed: int = 7,
              as_of: str = C.DEFAULT_AS_OF) -> DataFrame:
    return G.gen_cards(_tables(spark, path, "bank_account")["bank_account"], start, seed, as_of)


def gen_devices(spark: SparkSession, path: str, start: int = 1, seed: int = 7,
                as_of: str = C.DEFAULT_AS_OF) -> DataFrame:
    return G.gen_devices(_tables(spark, path, "bank_customer")["bank_customer"], start, seed, as_of)


def gen_auth_logs(spark: SparkSession, path: str, n: int = 20, start: int = 1, seed: int = 7,
                  as_of: str = C.DEFAULT_AS_OF) -> DataFrame:
    t = _tables(spark, path, "bank_customer", "device")
    return G.gen_auth_logs(t["bank_customer"], t["device"], n, start, seed, as_of)


def gen_transactions(spark: SparkSession, path: str, n: int = 50, start: int = 1, seed: int = 7,
                     as_of: str = C.DEFAULT_AS_OF) -> DataFrame:
    t = _tables(spark, path, "bank_account", "merchant", "card", "device", "auth_log")
    return G.gen_transactions(t["bank_account"], t["merchant"], t["card"], t["device"], t["auth_log"], n, start, seed, as_of)


def gen_fraud_alerts(spark: SparkSession, path: str, n: int = 10, start: int = 1, seed: int = 7,
                     as_of: str = C.DEFAULT_AS_OF) -> DataFrame:
    t = _tables(spark, path, "bank_customer", "payment", "device", "auth_log")
    return G.gen_fraud_alerts(t["bank_customer"], t["payment"], t["device"], t["auth_log"], n, start, seed, as_of)


def generate_daily_batch(spark: SparkSession, path: str, scale: int = 1, seed: int = 7) -> DataFrame:
    """Generates one day's batch after the existing keys, writes it, and summarizes what was written.

    Columns: Table, Rows, FirstKey, LastKey.
    """
    batch = D.generate_daily_batch(_tables(spark, path), scale=scale, seed=seed)
    target = new_table_dir(spark, "daily-batch")
    D.append_daily_batch(batch, target, "1")
    written = D.read_batched_tables(spark, target)
    parts = [written[t.stored].agg(F.count(F.lit(1)).alias("Rows"), F.min(t.key).alias("FirstKey"),
                                   F.max(t.key).alias("LastKey")).select(F.lit(t.source).alias("Table"), "*")
             for t in C.TABLES]
    return union_all(parts)


# Daily run ----------------------------------------------------------------------------------------

def daily_quality_audit_run(spark: SparkSession, path: str, as_of: str = C.DEFAULT_AS_OF,
                            report_path: str | None = None) -> DataFrame:
    """The gated daily run; its report is written as CSV. Returns the run's rows, pass or fail."""
    run = D.daily_quality_audit_run(_tables(spark, path),
                                    report_path or f"{new_table_dir(spark, 'quality-report')}/report.csv",
                                    as_of=as_of, raise_on_failure=False)
    return run.rows


# Streams ------------------------------------------------------------------------------------------

def _stream_dirs(spark: SparkSession, label: str, folder: str | None) -> tuple[str, str]:
    """Output and checkpoint of a stream: below `folder`, where a later run goes on, or below a fresh one."""
    base = folder or new_table_dir(spark, label)
    return f"{base}/out", f"{base}/checkpoint"


def _payment_files(path: str) -> str:
    """The payment table as a stream source: a glob matching the payment file(s)."""
    return f"{path.rstrip('/')}/payment.parque[t]"


def stream_high_value_without_auth(spark: SparkSession, path: str, folder: str | None = None) -> DataFrame:
    out, chk = _stream_dirs(spark, "stream-high-value", folder)
    tables = _tables(spark, path, "auth_log")
    ST.flag_high_value(ST.payment_stream(spark, _payment_files(path)), tables["auth_log"], out, chk).awaitTermination()
    return spark.read.schema("TransactionID long, Amount decimal(15,2), AuthLogID long, AuthType string").parquet(out)


def stream_unverified_device_payments(spark: SparkSession, path: str, folder: str | None = None) -> DataFrame:
    out, chk = _stream_dirs(spark, "stream-unverified-device", folder)
    tables = _tables(spark, path, "device")
    ST.flag_unverified_devices(ST.payment_stream(spark, _payment_files(path)), tables["device"], out, chk).awaitTermination()
    return spark.read.schema("TransactionID long, DeviceID long, Status string").parquet(out)


def stream_audit_counts(spark: SparkSession, path: str, folder: str | None = None) -> DataFrame:
    out, chk = _stream_dirs(spark, "stream-audit-counts", folder)
    ST.count_audit_rows(ST.payment_stream(spark, _payment_files(path)), _tables(spark, path), out, chk).awaitTermination()
    return ST.audit_counts_so_far(spark, out)


def stream_quality_counts(spark: SparkSession, path: str, folder: str | None = None) -> DataFrame:
    out, chk = _stream_dirs(spark, "stream-quality-counts", folder)
    ST.count_payment_rules(ST.payment_stream(spark, _payment_files(path)), _tables(spark, path), out, chk).awaitTermination()
    return ST.payment_rule_counts_so_far(spark, out)


def stream_daily_limit_windows(spark: SparkSession, path: str, folder: str | None = None) -> DataFrame:
    out, chk = _stream_dirs(spark, "stream-daily-limit", folder)
    ST.daily_limit_windows(ST.payment_stream(spark, _payment_files(path)), _tables(spark, path), out, chk).awaitTermination()
    return ST.daily_limit_breaches(spark, out)


def stream_payment_ingest(spark: SparkSession, path: str, folder: str | None = None) -> DataFrame:
    base = folder or new_table_dir(spark, "stream-ingest")
    queries = ST.ingest_payments(ST.payment_stream(spark, _payment_files(path)), _tables(spark, path),
                                 f"{base}/valid", f"{base}/quarantine", f"{base}/checkpoint")
    for q in queries:
        q.awaitTermination()
    return spark.read.schema(C.PAYMENT.schema).parquet(f"{base}/valid")


def stream_daily_spend_watermarked(spark: SparkSession, path: str, folder: str | None = None) -> DataFrame:
    out, chk = _stream_dirs(spark, "stream-daily-spend", folder)
    ST.daily_spend_watermarked(ST.payment_stream(spark, _payment_files(path)), _tables(spark, path), out, chk).awaitTermination()
    return spark.read.schema("CustomerID long, Day date, Payments long, TotalAmount decimal(25,2)").parquet(out)
