"""Payment-level quality and audit views: per-row rule flags, daily trends, marts and summaries."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payaudit import contract as C
from payaudit.functions import exprs as X
from payaudit.operators import audit as A
from payaudit.operators import checks as Q
from payaudit.operators.joins import left_join_nonnull, sent_if_few, union_all
from payaudit.sources.workspace import shared_dir

PAYMENT_NULL_COLUMNS = [c for t, c in C.required_columns() if t == "payment"]
PAYMENT_FOREIGN_KEYS = [(c, p, k) for t, c, p, k in C.FOREIGN_KEYS if t == "payment"]
PAYMENT_LISTED = [(c, vals) for t, c, vals in C.listed_columns() if t == "payment"]


def payment_rules() -> list[Q.Rule]:
    """The 19 payment rules, in report order: nulls, references, value lists, widths, key."""
    return (Q.null_rules([("payment", c) for c in PAYMENT_NULL_COLUMNS])
            + [Q.Rule("payment", c, Q.FOREIGN_KEY_CHECK, "fk", (p, k)) for c, p, k in PAYMENT_FOREIGN_KEYS]
            + [Q.Rule("payment", c, Q.ALLOWED_VALUES_CHECK, "allowed", v) for c, v in PAYMENT_LISTED]
            + [Q.Rule("payment", c, Q.WIDTH_CHECK, "width", C.VARCHAR_WIDTH) for c, _ in PAYMENT_LISTED]
            + [Q.Rule("payment", "TransactionID", Q.PRIMARY_KEY_CHECK, "pk")])


def dangling_references(payments: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every payment reference key that names no parent row: columns ref (reference number), key.

    Payment keys and parent keys, tagged with the parent's table, meet in one aggregation. Each cited key
    carries the references that cite it as bits of one number, so keys are combined before they move.
    """
    refs = [(i, c, (p, k)) for i, (c, p, k) in enumerate(PAYMENT_FOREIGN_KEYS)]
    parent_ids: dict[tuple[str, str], int] = {}
    for _, _, parent in refs:
        parent_ids.setdefault(parent, len(parent_ids))
    cited = ", ".join(f"struct({parent_ids[parent]} AS parent, CAST(`{c}` AS BIGINT) AS key, {1 << i} AS refs, 0 AS held)"
                      for i, c, parent in refs)
    keys = [payments.selectExpr(f"inline(array({cited}))")]
    keys += [tables[t].selectExpr(f"{j} AS parent", f"CAST(`{k}` AS BIGINT) AS key", "0 AS refs", "1 AS held") for (t, k), j in parent_ids.items()]
    numbers = ", ".join(str(i) for i, _, _ in refs)
    return (union_all(keys).filter("key IS NOT NULL").groupBy("parent", "key").agg(F.bit_or("refs").alias("refs"), F.max("held").alias("held"))
            .filter("held = 0").selectExpr(f"explode(filter(array({numbers}), i -> getbit(refs, i) = 1)) AS ref", "key"))


def with_orphan_flags(payments: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Add a boolean `orphan_<column>` per payment reference: a non-NULL key matching no parent.

    The payments join only the dangling keys, found once. These are few next to the parent tables and are
    sent to the payments, which then stay where they were read.
    """
    dangling = sent_if_few(dangling_references(payments, tables))
    out = payments
    for i, (column, _, _) in enumerate(PAYMENT_FOREIGN_KEYS):
        flag = f"orphan_{column}"
        missing = dangling.filter(F.col("ref") == i).selectExpr(f"key AS `{column}`", f"true AS {flag}")
        out = (left_join_nonnull(out, missing, column, [flag], spread_by=["TransactionID"])
               .withColumn(flag, F.coalesce(F.col(flag), F.lit(False))))
    return out


def with_reasons(payments: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Add Reasons: every rule the row breaks as 'kind:Column', distinct and ascending."""
    flagged = with_orphan_flags(payments, tables)
    reasons = ([F.when(F.col(c).isNull(), F.lit(f"null:{c}")) for c in PAYMENT_NULL_COLUMNS]
               + [F.when(X.off_list(c, v), F.lit(f"value:{c}")) for c, v in PAYMENT_LISTED]
               + [F.when(F.col(f"orphan_{c}"), F.lit(f"orphan:{c}")) for c, _, _ in PAYMENT_FOREIGN_KEYS]
               + [F.when(X.too_long(c, C.VARCHAR_WIDTH), F.lit(f"width:{c}")) for c, _ in PAYMENT_LISTED])
    found = F.array_sort(F.array_distinct(F.filter(F.array(*reasons), lambda r: r.isNotNull())))
    return flagged.select(*payments.columns, found.alias("Reasons"))


def judged_payments(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every payment with its Reasons and its Outcome: clean, or quarantined when it breaks a rule."""
    outcome = F.when(F.size("Reasons") > 0, "quarantined").otherwise("clean")
    return with_reasons(tables["payment"], tables).withColumn("Outcome", outcome)


def quarantine_invalid_payments(tables: Mapping[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Split payments into (clean rows, quarantined rows with Reasons); every row lands in one."""
    judged = with_reasons(tables["payment"], tables)
    cols = tables["payment"].columns
    clean = judged.filter(F.size("Reasons") == 0).select(*cols)
    quarantined = judged.filter(F.size("Reasons") > 0)
    return clean, quarantined


def day_of(c: str) -> F.Column:
    return F.to_date(F.col(c))


def incremental_quality_report(tables: Mapping[str, DataFrame], day: str = "2025-03-30") -> DataFrame:
    """The 19 payment rules over one day's payments, references resolved against full parents.

    The key rule counts the day's rows whose TransactionID is held by more than one row of the
    whole payment table. The day's rows are stored once; other tables, and the other days, are first
    cut down to the keys that the day cites. Columns: Table, Column, Check, Status, Violations.
    """
    payment = tables["payment"]
    shared_dir(payment.sparkSession)
    batch = payment.filter(day_of("TransactionDate") == F.lit(day).cast("date")).checkpoint()
    rules = payment_rules()
    batch_tables = {"payment": batch}
    for column, parent, key in PAYMENT_FOREIGN_KEYS:
        cited = batch.select(F.col(column).alias(key)).distinct()
        batch_tables[parent] = tables[parent].select(key).join(cited, key, "left_semi")
    same_keys = payment.select("TransactionID").join(batch.select("TransactionID").distinct(), "TransactionID", "left_semi")
    counts = Q.count_violations(batch_tables, rules[:-1])
    repeated = (Q.repeated_keys(same_keys, "TransactionID").filter(F.col("key").isNotNull())
                .select(F.col("key").alias("TransactionID")))
    key_rule = (batch.join(repeated, "TransactionID", "left_semi").agg(F.count(F.lit(1)).alias("Violations"))
                .select(F.lit(len(rules)).alias("Ordinal"), F.lit(C.PAYMENT.source).alias("Table"),
                        F.lit("TransactionID").alias("Column"), F.lit(Q.PRIMARY_KEY_CHECK).alias("Check"),
                        "Violations"))
    return (counts.unionByName(key_rule).coalesce(1).sortWithinPartitions("Ordinal")
            .select("Table", "Column", "Check", Q.status(F.col("Violations")).alias("Status"), "Violations"))


def payment_quality_by_day(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per calendar day: rows, rows with a NULL, an off-list value, a dangling reference, and copies.

    Columns: Day, Rows, RowsWithNull, RowsOffList, RowsOrphan, ExtraCopies.
    """
    flagged = with_orphan_flags(tables["payment"], tables)
    any_null = F.greatest(*[F.col(c).isNull() for c in PAYMENT_NULL_COLUMNS])
    any_off = F.greatest(*[X.off_list(c, v) for c, v in PAYMENT_LISTED])
    any_orphan = F.greatest(*[F.col(f"orphan_{c}") for c, _, _ in PAYMENT_FOREIGN_KEYS])
    per_key = (flagged.groupBy(day_of("TransactionDate").alias("Day"), "TransactionID")
               .agg(F.count(F.lit(1)).alias("n"), F.count_if(any_null).alias("nulls"),
                    F.count_if(any_off).alias("off"), F.count_if(any_orphan).alias("orphans")))
    return (per_key.groupBy("Day")
            .agg(F.sum("n").alias("Rows"), F.sum("nulls").alias("RowsWithNull"),
                 F.sum("off").alias("RowsOffList"), F.sum("orphans").alias("RowsOrphan"),
                 (F.sum("n") - F.count(F.lit(1))).alias("ExtraCopies"))
            .select("Day", *[F.col(c).cast("long") for c in
                             ["Rows", "RowsWithNull", "RowsOffList", "RowsOrphan", "ExtraCopies"]]))


def audit_counts_by_day(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per calendar day: payments and rows of the high-value and unverified-device rules.

    Columns: Day, Payments, HighValueUnauth, UnverifiedDevice.
    """
    marks = [
        tables["payment"].select(day_of("TransactionDate").alias("Day"), F.lit(1).alias("p"),
                                 F.lit(0).alias("h"), F.lit(0).alias("u")),
        A.high_value_without_auth(tables, extra=["TransactionDate"]).select(
            day_of("TransactionDate").alias("Day"), F.lit(0).alias("p"), F.lit(1).alias("h"), F.lit(0).alias("u")),
        A.unverified_device_usage(tables, extra=["TransactionDate"]).select(
            day_of("TransactionDate").alias("Day"), F.lit(0).alias("p"), F.lit(0).alias("h"), F.lit(1).alias("u")),
    ]
    return (union_all(marks).groupBy("Day")
            .agg(F.sum("p").cast("long").alias("Payments"), F.sum("h").cast("long").alias("HighValueUnauth"),
                 F.sum("u").cast("long").alias("UnverifiedDevice"))
            .filter(F.col("Payments") > 0))


def customer_daily_spend(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per customer and calendar day: payments, total amount and strongly authenticated payments.

    Copies of a repeated log count once. Columns: CustomerID, Day, Payments, TotalAmount,
    StrongAuthPayments.
    """
    pay = (tables["payment"].select("AccountID", "Amount", "AuthLogID", "TransactionDate")
           .withColumn("Day", day_of("TransactionDate")))
    logs = A.distinct_logs(tables["auth_log"], ["AuthType"])
    per_account = A.account_totals(left_join_nonnull(pay, logs, "AuthLogID", ["AuthType"]), ["Day"])
    owned = A.payments_with_owner(tables, per_account).filter(F.col("CustomerID").isNotNull())
    return (owned.groupBy("CustomerID", "Day")
            .agg(F.sum("rows").alias("Payments"), F.sum("amount").cast("decimal(25,2)").alias("TotalAmount"),
                 F.sum("strong").cast("long").alias("StrongAuthPayments")))


def daily_limit_replay(tables: Mapping[str, DataFrame], first: str | None = "2025-03-02", last: str | None = "2025-03-31",
                       limit=C.DAILY_LIMIT) -> DataFrame:
    """The daily-limit rule as if run at every midnight from `first` to `last` (None: without that end).

    A run at midnight sees the 24 hours before it, which is exactly the previous calendar day, so
    all runs are one aggregation by (customer, day) rather than one job per day. Joins as in the
    rule (copies of a log count once). Columns: AsOf, CustomerID, FirstName, LastName, TotalAmount.
    """
    as_of = (F.to_timestamp_ntz(F.date_add(day_of("TransactionDate"), 1).cast("string")))
    pay = (tables["payment"].select("AccountID", "Amount", "AuthLogID", "TransactionDate")
           .withColumn("AsOf", as_of).filter(F.col("AsOf").isNotNull()))
    if first:
        pay = pay.filter(F.col("AsOf") >= A.as_timestamp(f"{first} 00:00:00"))
    if last:
        pay = pay.filter(F.col("AsOf") <= A.as_timestamp(f"{last} 00:00:00"))
    logs = A.distinct_logs(tables["auth_log"], ["AuthType"])
    per_account = A.account_totals(left_join_nonnull(pay, logs, "AuthLogID", ["AuthType"]), ["AsOf"])
    per_run = A.customer_totals(tables, per_account, ["AsOf"])
    return (per_run.filter((F.col("TotalAmount") > A.money(limit)) & (F.col("strong") == 0))
            .select("AsOf", "CustomerID", "FirstName", "LastName", "TotalAmount"))


def payment_audit_mart(tables: Mapping[str, DataFrame], threshold=C.HIGH_VALUE_THRESHOLD) -> DataFrame:
    """Every payment row with its owner, merchant, device and log attributes and the two audit flags.

    Unmatched references give NULL attributes; no row drops. Copies of a repeated log count once;
    accounts, merchants and devices hold each key once, so joining them never repeats a payment.
    """
    pay = tables["payment"]
    accounts = tables["bank_account"]
    merchants = tables["merchant"]
    devices = tables["device"]
    logs = A.distinct_logs(tables["auth_log"], ["AuthType", "Status"])
    out = pay
    for parent, key, cols in [
        (accounts, "AccountID", {"CustomerID": "CustomerID"}),
        (merchants, "MerchantID", {"MerchantName": "MerchantName", "RiskScore": "MerchantRiskScore"}),
        (devices, "DeviceID", {"Status": "DeviceStatus"}),
        (logs, "AuthLogID", {"AuthType": "AuthType", "Status": "AuthStatus"}),
    ]:
        out = left_join_nonnull(out, parent, key, list(cols), cols, spread_by=["TransactionID"])
    high = F.coalesce(F.col("Amount") > A.money(threshold), F.lit(False)) & ~X.is_strong("AuthType")
    unverified = F.coalesce(F.col("DeviceStatus").isin(*C.UNVERIFIED_DEVICE_STATUSES), F.lit(False))
    return out.select(*pay.columns, "CustomerID", "MerchantName", "MerchantRiskScore", "DeviceStatus",
                      "AuthType", "AuthStatus", high.alias("HighValueUnauth"), unverified.alias("UnverifiedDevice"))


def _rule_hits(tables: Mapping[str, DataFrame], by: str) -> DataFrame:
    """Rows of the two row-level rules, tagged h (high value) or u (device), keyed by a payment column."""
    return union_all([
        A.high_value_without_auth(tables, extra=[by]).select(by, F.lit(1).alias("h"), F.lit(0).alias("u")),
        A.unverified_device_usage(tables, extra=[by]).select(by, F.lit(0).alias("h"), F.lit(1).alias("u")),
    ])


def customer_audit_summary(tables: Mapping[str, DataFrame], as_of=C.DEFAULT_AS_OF) -> DataFrame:
    """Per customer owning a paid-from account: payments, amount, rule rows and the daily-limit flag."""
    accounts = tables["bank_account"].select("AccountID", "CustomerID").filter(F.col("AccountID").isNotNull())
    pay = tables["payment"].select("AccountID", "Amount", F.lit(1).alias("p"), F.lit(0).alias("h"),
                                   F.lit(0).alias("u"))
    hits = _rule_hits(tables, "AccountID").select("AccountID", F.lit(None).cast(C.MONEY).alias("Amount"),
                                                   F.lit(0).alias("p"), "h", "u")
    per_account = (pay.unionByName(hits).groupBy("AccountID")
                   .agg(F.sum("p").alias("p"), F.sum("Amount").alias("amt"), F.sum("h").alias("h"),
                        F.sum("u").alias("u")))
    per_customer = (per_account.filter(F.col("p") > 0).join(accounts, "AccountID", "inner")
                    .filter(F.col("CustomerID").isNotNull())
                    .groupBy("CustomerID")
                    .agg(F.sum("p").cast("long").alias("Payments"), F.sum("amt").cast("decimal(25,2)").alias("TotalAmount"),
                         F.sum("h").cast("long").alias("HighValueUnauth"), F.sum("u").cast("long").alias("UnverifiedDevice")))
    breach = A.daily_limit_without_auth(tables, as_of=as_of).select("CustomerID", F.lit(True).alias("b")).distinct()
    return (per_customer.join(breach, "CustomerID", "left")
            .select("CustomerID", "Payments", "TotalAmount", "HighValueUnauth", "UnverifiedDevice",
                    F.coalesce(F.col("b"), F.lit(False)).alias("DailyLimitBreach")))


def merchant_audit_summary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per merchant key in payments: payments, amount, rule rows and share of all payments.

    Counting per merchant aggregates before shuffling, so the wallet merchant that takes a tenth
    of all payments costs one partial row per task.
    """
    pay = (tables["payment"].select("MerchantID", "Amount", F.lit(1).alias("p"), F.lit(0).alias("h"),
                                    F.lit(0).alias("u")))
    hits = _rule_hits(tables, "MerchantID").select("MerchantID", F.lit(None).cast(C.MONEY).alias("Amount"),
                                                    F.lit(0).alias("p"), "h", "u")
    per_merchant = (pay.unionByName(hits).filter(F.col("MerchantID").isNotNull()).groupBy("MerchantID")
                    .agg(F.sum("p").cast("long").alias("Payments"), F.sum("Amount").alias("TotalAmount"),
                         F.sum("h").cast("long").alias("HighValueUnauth"), F.sum("u").cast("long").alias("UnverifiedDevice")))
    total = tables["payment"].filter(F.col("MerchantID").isNotNull()).select(F.count(F.lit(1))).scalar()
    return per_merchant.select("MerchantID", "Payments", "TotalAmount", "HighValueUnauth", "UnverifiedDevice",
                               (F.col("Payments") / total).alias("Share"))


def unalerted_audit_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Payments flagged by the high-value or device rule that no fraud alert refers to."""
    alerted = tables["fraud_alert"].select("TransactionID").filter(F.col("TransactionID").isNotNull())
    return (_rule_hits(tables, "TransactionID").groupBy("TransactionID")
            .agg((F.max("h") > 0).alias("HighValueUnauth"), (F.max("u") > 0).alias("UnverifiedDevice"))
            .join(alerted, "TransactionID", "left_anti"))


def deduplicate_payments(payment: DataFrame) -> DataFrame:
    """One row per TransactionID (repeated rows are full copies); nothing else is dropped."""
    return payment.dropDuplicates(["TransactionID"])
