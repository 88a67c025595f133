"""Payment audit rules: each returns the violating rows as a lazy DataFrame.

Strong authentication means an authentication log whose AuthType is exactly OTP or Biometric; a
failed or pending attempt still counts, and the log's owner is not checked. Only the payment's own
AuthLogID is followed; auth_log.TransactionID is unrelated to it and never used here.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payaudit import contract as C
from payaudit.functions import exprs as X
from payaudit.operators.joins import left_join_nonnull


def as_timestamp(value: str | dt.datetime) -> F.Column:
    """A wall-clock (timestamp_ntz) literal."""
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(value).cast("timestamp_ntz")


def money(value) -> F.Column:
    """A decimal literal for an amount in dong (compared as decimals, never as floats)."""
    return F.lit(Decimal(str(value)))


def _with_log(payments: DataFrame, auth_log: DataFrame, log_cols: Sequence[str]) -> DataFrame:
    """Left join payments to every auth_log row with their AuthLogID (payments without one skip the join)."""
    return left_join_nonnull(payments, auth_log, "AuthLogID", log_cols)


def high_value_without_auth(tables: Mapping[str, DataFrame], threshold=C.HIGH_VALUE_THRESHOLD,
                            strong: Sequence[str] = C.STRONG_AUTH_TYPES, extra: Sequence[str] = ()) -> DataFrame:
    """Payments above the threshold whose linked log is missing, dangling or not strong.

    One row per (payment row, matching log row) pair, or one row for a payment with no match.
    Columns: TransactionID, Amount, AuthLogID, AuthType, then any `extra` payment columns.
    """
    extra = [c for c in extra if c not in ("TransactionID", "Amount", "AuthLogID")]
    pay = (tables["payment"].select("TransactionID", "Amount", "AuthLogID", *extra)
           .filter(F.col("Amount") > money(threshold)))
    joined = _with_log(pay, tables["auth_log"], ["AuthType"])
    return (joined.filter(~X.is_strong("AuthType", strong))
            .select("TransactionID", "Amount", "AuthLogID", "AuthType", *extra))


def unverified_device_usage(tables: Mapping[str, DataFrame],
                            statuses: Sequence[str] = C.UNVERIFIED_DEVICE_STATUSES,
                            extra: Sequence[str] = ()) -> DataFrame:
    """Payments made from a device whose current status is in `statuses` (exact comparison).

    Columns: TransactionID, DeviceID, Status (the device's), then any `extra` payment columns.
    """
    devices = (tables["device"].select("DeviceID", "Status")
               .filter(F.col("Status").isin(*statuses) & F.col("DeviceID").isNotNull()))
    extra = [c for c in extra if c not in ("TransactionID", "DeviceID")]
    pay = tables["payment"].select("TransactionID", "DeviceID", *extra).filter(F.col("DeviceID").isNotNull())
    return pay.join(devices, "DeviceID", "inner").select("TransactionID", "DeviceID", "Status", *extra)


def payments_with_owner(tables: Mapping[str, DataFrame], payments: DataFrame | None = None) -> DataFrame:
    """Payments joined to their account's owner (payments on unknown accounts drop)."""
    pay = tables["payment"] if payments is None else payments
    accounts = tables["bank_account"].select("AccountID", "CustomerID").filter(F.col("AccountID").isNotNull())
    return pay.join(accounts, "AccountID", "inner")


def daily_limit_without_auth(tables: Mapping[str, DataFrame], as_of=C.DEFAULT_AS_OF, limit=C.DAILY_LIMIT,
                             lookback_hours: int = 24, strong: Sequence[str] = C.STRONG_AUTH_TYPES,
                             bounded: bool = False) -> DataFrame:
    """Customers whose payments since as_of minus the lookback total over the limit, none strong.

    The window is inclusive at its start and, as in the source rule, open-ended unless `bounded`
    (then payments at or after as_of are left out, as when replaying a past day). Payments join the
    account and the customer (rows without both drop) and their log, if any; a log stored twice counts
    once, so it never multiplies an amount.
    Columns: CustomerID, FirstName, LastName, TotalAmount.
    """
    start = as_timestamp(as_of) - F.make_dt_interval(hours=F.lit(lookback_hours))
    cond = F.col("TransactionDate") >= start
    if bounded:
        cond = cond & (F.col("TransactionDate") < as_timestamp(as_of))
    pay = tables["payment"].select("AccountID", "Amount", "AuthLogID", "TransactionDate").filter(cond)
    logs = distinct_logs(tables["auth_log"], ["AuthType"])
    per_account = account_totals(_with_log(pay, logs, ["AuthType"]), [], strong)
    per_customer = customer_totals(tables, per_account, [])
    return (per_customer.filter((F.col("TotalAmount") > money(limit)) & (F.col("strong") == 0))
            .select("CustomerID", "FirstName", "LastName", "TotalAmount"))


def account_totals(with_log: DataFrame, keys: Sequence[str], strong: Sequence[str] = C.STRONG_AUTH_TYPES) -> DataFrame:
    """Per account (and `keys`): summed Amount, strongly authenticated rows and rows.

    Summing per account before any join means a busy account sends one partial row per task,
    and the joins that follow see one row per account instead of one per payment.
    """
    return (with_log.filter(F.col("AccountID").isNotNull()).groupBy("AccountID", *keys)
            .agg(F.sum("Amount").alias("amount"), F.count_if(X.is_strong("AuthType", strong)).alias("strong"),
                 F.count(F.lit(1)).alias("rows")))


def customer_totals(tables: Mapping[str, DataFrame], per_account: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Account totals joined to the account's owner and the customer, summed per customer (and `keys`).

    Accounts or customers that do not exist drop, as in the rule's inner joins.
    Columns: CustomerID, FirstName, LastName, *keys, TotalAmount, strong, rows.
    """
    owned = payments_with_owner(tables, per_account)
    customers = tables["bank_customer"].select("CustomerID", "FirstName", "LastName")
    return (owned.join(customers, "CustomerID", "inner")
            .groupBy("CustomerID", "FirstName", "LastName", *keys)
            .agg(F.sum("amount").cast("decimal(25,2)").alias("TotalAmount"), F.sum("strong").alias("strong"),
                 F.sum("rows").alias("rows")))


def risk_tag_mismatch(payment: DataFrame, threshold=C.HIGH_VALUE_THRESHOLD) -> DataFrame:
    """Payments whose stored RiskTag contradicts the amount rule (High exactly above the threshold)."""
    high = F.col("Amount") > money(threshold)
    wrong = F.when(high, F.col("RiskTag") != F.lit("High")).otherwise(~F.col("RiskTag").isin("Low", "Medium"))
    return (payment.filter(F.col("Amount").isNotNull() & F.col("RiskTag").isNotNull() & wrong)
            .select("TransactionID", "Amount", "RiskTag", high.alias("ExpectedHigh")))


def card_account_mismatch(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Payments charged to a card of another account (NULL on just one side counts as different)."""
    cards = tables["card"].select("CardID", F.col("AccountID").alias("CardAccountID"))
    pay = tables["payment"].select("TransactionID", "AccountID", "CardID").filter(F.col("CardID").isNotNull())
    return (pay.join(cards, "CardID", "inner")
            .filter(~F.col("AccountID").eqNullSafe(F.col("CardAccountID")))
            .select("TransactionID", "AccountID", "CardID", "CardAccountID"))


def _differs(a: str, b: str) -> F.Column:
    """Not equal, with NULL different from everything, NULL included."""
    return F.col(a).isNull() | F.col(b).isNull() | (F.col(a) != F.col(b))


def device_owner_mismatch(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Payments from a device owned by someone other than the paying account's owner."""
    pay = tables["payment"].select("TransactionID", "AccountID", "DeviceID").filter(F.col("DeviceID").isNotNull())
    owned = payments_with_owner(tables, pay).withColumnRenamed("CustomerID", "AccountOwner")
    devices = tables["device"].select("DeviceID", F.col("CustomerID").alias("DeviceOwner"))
    return (owned.join(devices, "DeviceID", "inner").filter(_differs("AccountOwner", "DeviceOwner"))
            .select("TransactionID", "AccountOwner", "DeviceID", "DeviceOwner"))


def distinct_logs(auth_log: DataFrame, cols: Sequence[str]) -> DataFrame:
    """auth_log with copies of a repeated row counted once (copies share their AuthLogID)."""
    return auth_log.select("AuthLogID", *cols).filter(F.col("AuthLogID").isNotNull()).dropDuplicates(["AuthLogID"])


def auth_log_owner_mismatch(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Payments authenticated by a log of a different customer than the paying account's owner."""
    pay = tables["payment"].select("TransactionID", "AccountID", "AuthLogID").filter(F.col("AuthLogID").isNotNull())
    owned = payments_with_owner(tables, pay).withColumnRenamed("CustomerID", "AccountOwner")
    logs = distinct_logs(tables["auth_log"], ["CustomerID"]).withColumnRenamed("CustomerID", "LogOwner")
    return (owned.join(logs, "AuthLogID", "inner").filter(_differs("AccountOwner", "LogOwner"))
            .select("TransactionID", "AccountOwner", "AuthLogID", "LogOwner"))
