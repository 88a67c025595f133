"""Fraud alerts: bursts of payments from one device, how far alerts cover the audit's findings, and new alerts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payaudit import contract as C
from payaudit.functions import exprs as X
from payaudit.operators import audit as A
from payaudit.operators.joins import left_join_nonnull, union_all
from payaudit.operators.keys import dense_rank_by
from payaudit.plans import payments as P
from payaudit.plans import reports as R


def payment_velocity_by_device(payment: DataFrame) -> DataFrame:
    """Payments and accounts of each device in the hour up to each of its payments.

    Copies of a payment count once. A payment enters the count at its time and leaves it an hour
    later; its account leaves earlier when the same account pays again. Running sums of these steps
    give every window. Each hour of a device is summed on its own, next to the hour before it, so a
    busy device spreads over many tasks.
    Columns: DeviceID, WindowEnd, Payments, Accounts, Burst (two or more accounts).
    """
    hour = F.make_dt_interval(hours=F.lit(1))
    paid = (payment.filter(F.col("DeviceID").isNotNull() & F.col("TransactionDate").isNotNull())
            .select("TransactionID", "DeviceID", "AccountID", F.col("TransactionDate").alias("At"))
            .dropDuplicates(["TransactionID"])
            .withColumn("Hour", F.explode(F.array(X.hour_of("At"), X.hour_of("At") + hour))))
    again = F.lead("At").over(Window.partitionBy("DeviceID", "Hour", "AccountID").orderBy("At"))
    known = F.col("AccountID").isNotNull().cast("long")

    def step(at, payments, accounts):
        return F.struct(at.alias("At"), payments.cast("long").alias("payments"), accounts.alias("accounts"))
    steps = F.array(step(F.col("At"), F.lit(1), known), step(F.col("At") + hour, F.lit(-1), F.lit(0).cast("long")),
                    step(F.least("again", F.col("At") + hour), F.lit(0), -known))
    moments = (paid.withColumn("again", again).select("DeviceID", "Hour", F.inline(steps))
               .groupBy("DeviceID", "Hour", "At")
               .agg(F.sum("payments").alias("payments"), F.sum("accounts").alias("accounts"),
                    F.max("payments").alias("starts")))
    so_far = Window.partitionBy("DeviceID", "Hour").orderBy("At")
    return (moments.withColumn("Payments_", F.sum("payments").over(so_far))
            .withColumn("Accounts_", F.sum("accounts").over(so_far))
            .filter((F.col("starts") == 1) & (X.hour_of("At") == F.col("Hour")))
            .select("DeviceID", F.col("At").alias("WindowEnd"), F.col("Payments_").alias("Payments"),
                    F.col("Accounts_").alias("Accounts"), (F.col("Accounts_") >= 2).alias("Burst")))


def alert_coverage_by_rule(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per day and audit rule: violations, those that an open alert refers to, and their share.

    The payment rules count distinct payments on their own day. The daily limit counts customers over
    the limit on a calendar day, covered by an alert for any of their payments of that day.
    Columns: Day, Check, Violations, Covered, Share.
    """
    opened = (tables["fraud_alert"].filter((F.col("Status") == "Open") & F.col("TransactionID").isNotNull())
              .select("TransactionID").distinct().withColumn("covered", F.lit(True)))

    def payments_of(check: str, rows: DataFrame) -> DataFrame:
        found = rows.select("TransactionID", P.day_of("TransactionDate").alias("Day")).distinct()
        return found.join(opened, "TransactionID", "left").select("Day", F.lit(check).alias("Check"), "covered")

    alerted = (A.payments_with_owner(tables, tables["payment"].join(opened, "TransactionID"))
               .select("CustomerID", P.day_of("TransactionDate").alias("Day"), "covered").distinct())
    over = (P.daily_limit_replay(tables, first=None, last=None)
            .select("CustomerID", F.date_sub(P.day_of("AsOf"), 1).alias("Day")).distinct())
    found = union_all([
        payments_of(R.HIGH_VALUE_AUTH, A.high_value_without_auth(tables, extra=["TransactionDate"])),
        payments_of(R.UNVERIFIED_DEVICE, A.unverified_device_usage(tables, extra=["TransactionDate"])),
        over.join(alerted, ["CustomerID", "Day"], "left").select("Day", F.lit(R.DAILY_LIMIT_AUTH).alias("Check"), "covered"),
    ])
    return (found.groupBy("Day", "Check").agg(F.count(F.lit(1)).alias("Violations"), F.count("covered").alias("Covered"))
            .withColumn("Share", F.col("Covered") / F.col("Violations")))


def new_fraud_alerts(tables: Mapping[str, DataFrame], as_of: str = C.DEFAULT_AS_OF) -> tuple[DataFrame, DataFrame]:
    """An open alert for every payment that breaks a payment rule and has none, and the payments left over.

    The second table holds the TransactionIDs of violations whose account or customer does not exist.
    Alert keys follow the largest stored one. A payment breaking both rules scores highest.
    """
    found = P.unalerted_audit_violations(tables)
    payments = tables["payment"].select("TransactionID", "AccountID", "DeviceID", "AuthLogID").dropDuplicates(["TransactionID"])
    owners = (tables["bank_account"].select("AccountID", "CustomerID").dropDuplicates(["AccountID"])
              .join(tables["bank_customer"].select("CustomerID").distinct(), "CustomerID"))
    rows = left_join_nonnull(found.join(payments, "TransactionID"), owners, "AccountID", ["CustomerID"])
    for parent, key in (("device", "DeviceID"), ("auth_log", "AuthLogID")):
        known = tables[parent].select(key, F.col(key).alias(f"known_{key}")).distinct()
        rows = left_join_nonnull(rows, known, key, [f"known_{key}"])
    owned = rows.filter(F.col("CustomerID").isNotNull())
    last = tables["fraud_alert"].agg(F.max("AlertID")).first()[0] or 0
    both = F.col("HighValueUnauth") & F.col("UnverifiedDevice")
    alerts = dense_rank_by(owned, [F.col("TransactionID")], "AlertID", int(last)).select(
        F.col("AlertID").cast("long").alias("AlertID"), "TransactionID", "CustomerID",
        F.col("known_DeviceID").alias("DeviceID"), F.col("known_AuthLogID").alias("AuthLogID"),
        F.when(F.col("UnverifiedDevice"), "Suspicious Device").otherwise("Unusual Activity").alias("AlertType"),
        A.as_timestamp(as_of).alias("AlertDate"), F.when(both, 90).otherwise(70).alias("RiskScore"),
        F.lit("Open").alias("Status"), F.when(both, "High").otherwise("Medium").alias("RiskTag"))
    return alerts, rows.filter(F.col("CustomerID").isNull()).select("TransactionID")
