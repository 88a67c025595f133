"""Synthetic banking rows generated as Spark jobs, reproducible from a seed.

Every random choice is a hash of (seed, a label naming the choice, the row's key), so the rows are
identical on any cluster size or partitioning. Child rows come from exploding a drawn count per
parent; references to existing rows pick a uniform position among the parent's distinct keys,
numbered densely, and join on it. Unique values (account and card numbers) are permutations of the
row's own key, so they never collide.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payaudit import contract as C
from payaudit.functions import exprs as X
from payaudit.operators.keys import choose_existing, dense_rank_by

ACCOUNT_TYPES = ("Checking", "Savings", "Credit")
ACCOUNT_STATUSES_NEW = ("Active", "Frozen")
CARD_TYPES = ("Debit", "Credit", "Prepaid")
CARD_STATUSES = ("Active", "Blocked", "Expired")
CUSTOMER_STATUSES = ("Active", "Suspended", "Inactive")
DEVICE_TYPES = ("Mobile", "Desktop", "Tablet")
DEVICE_STATUSES = ("Trusted", "Suspicious", "Blocked")
RISK_TAGS = ("Low", "Medium", "High")
AUTH_TYPES = ("OTP", "Biometric", "Password")
AUTH_STATUSES = ("Success", "Failed", "Pending")
TRANSACTION_TYPES = ("Online", "POS", "ATM", "Transfer", "Refund")
TRANSACTION_STATUSES = ("Completed", "Pending", "Declined")
ALERT_TYPES = ("Unusual Activity", "High-Risk Merchant", "Suspicious Device", "Failed Authentication")
ALERT_STATUSES = ("Open", "Resolved", "False")
MERCHANT_CATEGORIES = ("Retail", "Food", "Online", "Travel")
# Short name lists for generated customers and merchants.
GIVEN_NAMES = ("An", "Binh", "Chi", "Dung", "Giang", "Hoa", "Khanh", "Lan", "Minh", "Nam", "Phuong", "Quang",
               "Thao", "Trung", "Tuan", "Vy")
FAMILY_NAMES = ("Nguyen", "Tran", "Le", "Pham", "Hoang", "Phan", "Vu", "Dang", "Bui", "Do")
STREETS = ("Le Loi", "Tran Hung Dao", "Nguyen Hue", "Hai Ba Trung", "Ly Thuong Kiet", "Dien Bien Phu")
CITIES = ("Ha Noi", "Ho Chi Minh City", "Da Nang", "Hai Phong", "Can Tho", "Hue")
COMPANY_WORDS = ("Sao Mai", "Hoang Long", "Phuc An", "Viet Tin", "Minh Phat", "Dai Nam", "Kim Thanh", "Thanh Cong")

_SECONDS_30_DAYS = 30 * 86400


def _as_of(as_of: str) -> Column:
    return F.lit(as_of).cast("timestamp_ntz")


def _key_digits(key: Column, seed: int, label: str, n: int = 16) -> Column:
    """n digits (n even) that look random but never repeat: a keyed permutation of the numbers below 10**n.

    The key is split into two halves of digits; each round adds a draw from one half to the other.
    """
    half = 10 ** (n // 2)
    right = F.pmod(key, F.lit(half))
    left = F.pmod(F.round((key - right) / half).cast("long"), F.lit(half))
    for turn in range(4):
        left, right = right, F.pmod(left + X.below(X.draw(seed, f"{label}-{turn}", right), half), F.lit(half))
    return F.concat(*[F.lpad(part.cast("string"), n // 2, "0") for part in (left, right)])


def _drawer(seed: int, prefix: str, key: Column):
    """Draws for one generated table: d(label) is the draw named prefix-label for the row's key."""
    def d(label: str) -> Column:
        return X.draw(seed, f"{prefix}-{label}", key)
    return d


def _money_between(h: Column, lo_cents: int, hi_cents: int) -> Column:
    return ((F.lit(lo_cents) + X.below(h, hi_cents - lo_cents + 1)).cast("decimal(20,0)") / 100).cast(C.MONEY)


def _recent(h: Column, as_of: str, seconds: int = _SECONDS_30_DAYS) -> Column:
    """A time between as_of minus `seconds` and as_of, at whole seconds."""
    return F.timestamp_add("SECOND", -X.below(h, seconds + 1), _as_of(as_of))


def _children(parents: DataFrame, key: str, seed: int, label: str, lo: int, hi: int) -> DataFrame:
    """lo..hi (uniform) child slots per distinct parent key: columns key, slot."""
    counts = (parents.select(key).filter(F.col(key).isNotNull()).distinct()
              .withColumn("_k", (F.lit(lo) + X.below(X.draw(seed, label, key), hi - lo + 1)).cast("int")))
    return (counts.filter(F.col("_k") > 0)
            .select(key, F.posexplode(F.array_repeat(F.lit(0), F.col("_k"))).alias("slot", "_z"))
            .drop("_z"))


def _pick_existing(rows: DataFrame, parents: DataFrame, key: str, out: str, seed: int, label: str,
                   id_col: str, half: bool = False) -> DataFrame:
    """Add `out`: a uniformly chosen existing `key` of `parents` (or NULL half the time when `half`)."""
    present = X.chance(X.draw(seed, label + "-present", id_col), 0.5) if half else None
    return choose_existing(rows, parents, key, out, X.draw(seed, label, id_col), present)


def gen_customers(spark: SparkSession, n: int = 10, start: int = 1, seed: int = 7,
                  as_of: str = C.DEFAULT_AS_OF) -> DataFrame:
    """n customers with keys start..start+n-1: names, email, phone, address, 12-digit ID, age 18-80."""
    k = F.col("CustomerID")
    d = _drawer(seed, "customer", k)
    first = X.pick(d("first"), GIVEN_NAMES)
    last = X.pick(d("last"), FAMILY_NAMES)
    days_old = F.lit(18 * 365) + X.below(d("age"), 62 * 365 + 1)
    return (spark.range(start, start + n).withColumnRenamed("id", "CustomerID")
            .select(k, first.alias("FirstName"), last.alias("LastName"),
                    F.concat(F.lower(first), F.lit("."), k.cast("string"), F.lit("@example.com")).alias("Email"),
                    F.concat(F.lit("0"), X.digits(d("phone"), 9)).alias("Phone"),
                    F.concat_ws(", ", F.concat((X.below(d("no"), 300) + 1).cast("string"), F.lit(" "),
                                               X.pick(d("street"), STREETS)), X.pick(d("city"), CITIES)).alias("Address"),
                    _key_digits(k, seed, "cccd", 12).alias("CCCD_Passport"),
                    F.date_sub(_as_of(as_of).cast("date"), days_old.cast("int")).alias("DateOfBirth"),
                    X.pick(d("status"), CUSTOMER_STATUSES).alias("Status")))


def gen_merchants(spark: SparkSession, n: int = 10, start: int = 1, seed: int = 7) -> DataFrame:
    """n merchants: company name, address, risk score 0-100, one of four categories."""
    k = F.col("MerchantID")
    d = _drawer(seed, "merchant", k)
    return (spark.range(start, start + n).withColumnRenamed("id", "MerchantID")
            .select(k, F.concat_ws(" ", X.pick(d("name"), COMPANY_WORDS), F.lit("Co."), k.cast("string")).alias("MerchantName"),
                    X.pick(d("category"), MERCHANT_CATEGORIES).alias("Category"),
                    F.concat_ws(", ", X.pick(d("street"), STREETS), X.pick(d("city"), CITIES)).alias("Location"),
                    X.below(d("risk"), 101).cast("int").alias("RiskScore")))


def gen_accounts(customers: DataFrame, start: int = 1, seed: int = 7, as_of: str = C.DEFAULT_AS_OF) -> DataFrame:
    """One to three accounts per distinct customer, AccountID consecutive from `start`."""
    slots = _children(customers, "CustomerID", seed, "accounts", 1, 3)
    keyed = dense_rank_by(slots, [F.col("CustomerID"), F.col("slot")], "AccountID", start - 1)
    k = F.col("AccountID")
    d = _drawer(seed, "account", k)
    return keyed.select(
        k.cast("long").alias("AccountID"), "CustomerID",
        X.pick(d("type"), ACCOUNT_TYPES).alias("AccountType"),
        _key_digits(k, seed, "account-number").alias("AccountNumber"),
        _money_between(d("balance"), 10_000_000, 5_000_000_000).alias("Balance"),
        F.date_sub(_as_of(as_of).cast("date"), X.below(d("open"), 731).cast("int")).alias("OpenDate"),
        X.pick(d("status"), ACCOUNT_STATUSES_NEW).alias("Status"))


def gen_cards(accounts: DataFrame, start: int = 1, seed: int = 7, as_of: str = C.DEFAULT_AS_OF) -> DataFrame:
    """Zero to two cards per distinct account, CardID consecutive from `start`."""
    slots = _children(accounts, "AccountID", seed, "cards", 0, 2)
    keyed = dense_rank_by(slots, [F.col("AccountID"), F.col("slot")], "CardID", start - 1)
    k = F.col("CardID")
    d = _drawer(seed, "card", k)
    today = _as_of(as_of).cast("date")
    span = F.datediff(F.add_months(today, 36), today) + 1
    return keyed.select(
        k.cast("long").alias("CardID"), "AccountID",
        _key_digits(k, seed, "card-number").alias("CardNumber"),
        X.pick(d("type"), CARD_TYPES).alias("CardType"),
        F.date_add(today, X.below(d("expiry"), span).cast("int")).alias("ExpiryDate"),
        X.digits(d("cvv"), 3).alias("CVV"),
        X.pick(d("status"), CARD_STATUSES).alias("Status"))


def gen_devices(customers: DataFrame, start: int = 1, seed: int = 7, as_of: str = C.DEFAULT_AS_OF) -> DataFrame:
    """One to three devices per distinct customer, DeviceID consecutive from `start`."""
    slots = _children(customers, "CustomerID", seed, "devices", 1, 3)
    keyed = dense_rank_by(slots, [F.col("CustomerID"), F.col("slot")], "DeviceID", start - 1)
    k = F.col("DeviceID")
    d = _drawer(seed, "device", k)
    ip = F.concat_ws(".", *[(X.below(d(f"ip{i}"), 254) + 1).cast("string") for i in range(4)])
    return keyed.select(
        k.cast("long").alias("DeviceID"), "CustomerID",
        X.pick(d("type"), DEVICE_TYPES).alias("DeviceType"),
        X.uuid_text(F.concat_ws(":", F.lit(str(seed)), F.lit("device-fingerprint"), k.cast("string")))
        .alias("DeviceFingerprint"),
        ip.alias("IPAddress"),
        _recent(d("used"), as_of).alias("LastUsed"),
        X.pick(d("status"), DEVICE_STATUSES).alias("Status"),
        X.pick(d("risk"), RISK_TAGS).alias("RiskTag"))


def gen_auth_logs(customers: DataFrame, devices: DataFrame, n: int = 20, start: int = 1, seed: int = 7,
                  as_of: str = C.DEFAULT_AS_OF) -> DataFrame:
    """n authentication attempts, AuthLogID start..start+n-1, not yet linked to payments."""
    spark = customers.sparkSession
    k = F.col("AuthLogID")
    d = _drawer(seed, "auth", k)
    rows = spark.range(start, start + n).withColumnRenamed("id", "AuthLogID")
    rows = _pick_existing(rows, customers, "CustomerID", "CustomerID", seed, "auth-customer", "AuthLogID")
    rows = _pick_existing(rows, devices, "DeviceID", "DeviceID", seed, "auth-device", "AuthLogID", half=True)
    return rows.select(
        k, "CustomerID", F.lit(None).cast("long").alias("TransactionID"),
        X.pick(d("type"), AUTH_TYPES).alias("AuthType"),
        _recent(d("date"), as_of).alias("AuthDate"),
        X.pick(d("status"), AUTH_STATUSES).alias("Status"),
        F.when(X.chance(d("otp?"), 0.5), X.digits(d("otp"), 6)).alias("OTPCode"),
        F.when(X.chance(d("bio?"), 0.5), X.uuid_text(d("bio"))).alias("BiometricData"),
        "DeviceID",
        X.pick(d("risk"), RISK_TAGS).alias("RiskTag"))


def risk_tag_for(amount: Column, h: Column, threshold=C.HIGH_VALUE_THRESHOLD) -> Column:
    """High above the threshold, otherwise Low or Medium from the draw."""
    high = F.coalesce(amount > F.lit(Decimal(str(threshold))), F.lit(False))
    return F.when(high, F.lit("High")).otherwise(X.pick(h, ["Low", "Medium"]))


def gen_transactions(accounts: DataFrame, merchants: DataFrame, cards: DataFrame, devices: DataFrame,
                     auth_logs: DataFrame, n: int = 50, start: int = 1, seed: int = 7,
                     as_of: str = C.DEFAULT_AS_OF) -> DataFrame:
    """n payments, TransactionID start..start+n-1, over existing accounts, merchants and options."""
    spark = accounts.sparkSession
    k = F.col("TransactionID")
    d = _drawer(seed, "payment", k)
    rows = spark.range(start, start + n).withColumnRenamed("id", "TransactionID")
    rows = _pick_existing(rows, accounts, "AccountID", "AccountID", seed, "pay-account", "TransactionID")
    rows = _pick_existing(rows, merchants, "MerchantID", "MerchantID", seed, "pay-merchant", "TransactionID")
    rows = _pick_existing(rows, cards, "CardID", "CardID", seed, "pay-card", "TransactionID", half=True)
    rows = _pick_existing(rows, devices, "DeviceID", "DeviceID", seed, "pay-device", "TransactionID", half=True)
    rows = _pick_existing(rows, auth_logs, "AuthLogID", "AuthLogID", seed, "pay-auth", "TransactionID", half=True)
    amount = _money_between(d("amount"), 1_000_000, 5_000_000_000)
    return rows.select(
        k, "AccountID", "CardID", "MerchantID", amount.alias("Amount"),
        _recent(d("date"), as_of).alias("TransactionDate"),
        X.pick(d("type"), TRANSACTION_TYPES).alias("TransactionType"),
        X.pick(d("status"), TRANSACTION_STATUSES).alias("Status"),
        "DeviceID", "AuthLogID",
        risk_tag_for(amount, d("risk")).alias("RiskTag"))


def gen_fraud_alerts(customers: DataFrame, payments: DataFrame, devices: DataFrame, auth_logs: DataFrame,
                     n: int = 10, start: int = 1, seed: int = 7, as_of: str = C.DEFAULT_AS_OF) -> DataFrame:
    """n fraud alerts, AlertID start..start+n-1, over existing keys; not derived from audit results."""
    spark = customers.sparkSession
    k = F.col("AlertID")
    d = _drawer(seed, "alert", k)
    rows = spark.range(start, start + n).withColumnRenamed("id", "AlertID")
    rows = _pick_existing(rows, customers, "CustomerID", "CustomerID", seed, "alert-customer", "AlertID")
    rows = _pick_existing(rows, payments, "TransactionID", "TransactionID", seed, "alert-payment", "AlertID", half=True)
    rows = _pick_existing(rows, devices, "DeviceID", "DeviceID", seed, "alert-device", "AlertID", half=True)
    rows = _pick_existing(rows, auth_logs, "AuthLogID", "AuthLogID", seed, "alert-auth", "AlertID", half=True)
    return rows.select(
        k, "TransactionID", "CustomerID", "DeviceID", "AuthLogID",
        X.pick(d("type"), ALERT_TYPES).alias("AlertType"),
        _recent(d("date"), as_of).alias("AlertDate"),
        X.below(d("risk-score"), 101).cast("int").alias("RiskScore"),
        X.pick(d("status"), ALERT_STATUSES).alias("Status"),
        X.pick(d("risk"), RISK_TAGS).alias("RiskTag"))
