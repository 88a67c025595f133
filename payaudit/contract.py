"""The banking data contract: tables, declared types, required columns, value lists and keys.

The eight operational tables of the bank are described here as plain Python data. Every check,
audit rule and generator reads its rules from this module instead of from a database catalog, so
the same rules apply whether the tables come from Parquet files, a JDBC source or a stream.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Declared string width of every VARCHAR column.
VARCHAR_WIDTH = 255
# Money columns are DECIMAL(15,2): at most 13 integer digits and 2 decimals.
MONEY = T.DecimalType(15, 2)

# Columns skipped by the null check in every table, as the source job does.
NULL_CHECK_EXCLUDED = ("TransactionID", "CardID", "DeviceID", "AuthLogID")

# Authentication types that count as strong authentication.
STRONG_AUTH_TYPES = ("OTP", "Biometric")
# Device statuses that make a payment come from an unverified device.
UNVERIFIED_DEVICE_STATUSES = ("Suspicious", "Blocked")
# Payment amount above which a payment is high value (dong).
HIGH_VALUE_THRESHOLD = "10000000"
# Daily spending above which a customer needs strong authentication (dong).
DAILY_LIMIT = "20000000"
# Natural audit time of the payment window.
DEFAULT_AS_OF = "2025-03-31 00:00:00"


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    required: bool = False
    allowed: tuple[str, ...] | None = None
    width: int | None = None
    unique: bool = False
    value_range: tuple[int, int] | None = None
    default: object = None


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str  # stored table name of the parent
    parent_key: str


@dataclass(frozen=True)
class Table:
    stored: str  # name of the stored table or file
    source: str  # name the reports use
    key: str
    columns: tuple[Column, ...]
    foreign_keys: tuple[ForeignKey, ...] = field(default=())

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"{self.source} has no column {name}")


def _s(name, required=False, allowed=None, unique=False, width=VARCHAR_WIDTH):
    return Column(name, T.StringType(), required, allowed, width, unique)


def _text(name, required=False):
    return Column(name, T.StringType(), required, None, None)


def _id(name, required=True):
    return Column(name, T.LongType(), required)


LOW_MEDIUM_HIGH = ("Low", "Medium", "High")

CUSTOMER = Table("bank_customer", "Customer", "CustomerID", (
    _id("CustomerID"),
    _s("FirstName", True),
    _s("LastName", True),
    _s("Email", True, unique=True),
    _s("Phone"),
    _text("Address"),
    _s("CCCD_Passport", True, unique=True),
    Column("DateOfBirth", T.DateType(), True),
    _s("Status", True, ("Active", "Suspended", "Inactive")),
))

ACCOUNT = Table("bank_account", "BankAccount", "AccountID", (
    _id("AccountID"),
    _id("CustomerID"),
    _s("AccountType", True, ("Checking", "Savings", "Credit")),
    _s("AccountNumber", True, unique=True),
    Column("Balance", MONEY, True, default="0.00"),
    Column("OpenDate", T.DateType(), True),
    _s("Status", True, ("Active", "Frozen", "Closed")),
), (ForeignKey("CustomerID", "bank_customer", "CustomerID"),))

CARD = Table("card", "Card", "CardID", (
    _id("CardID"),
    _id("AccountID"),
    _s("CardNumber", True, unique=True),
    _s("CardType", True, ("Debit", "Credit", "Prepaid")),
    Column("ExpiryDate", T.DateType(), True),
    _s("CVV", True),
    _s("Status", True, ("Active", "Blocked", "Expired")),
), (ForeignKey("AccountID", "bank_account", "AccountID"),))

MERCHANT = Table("merchant", "Merchant", "MerchantID", (
    _id("MerchantID"),
    _s("MerchantName", True),
    _s("Category"),
    _text("Location"),
    Column("RiskScore", T.IntegerType(), True, value_range=(0, 100), default=0),
))

DEVICE = Table("device", "Device", "DeviceID", (
    _id("DeviceID"),
    _id("CustomerID"),
    _s("DeviceType", True, ("Mobile", "Desktop", "Tablet")),
    _s("DeviceFingerprint", True, unique=True),
    _s("IPAddress"),
    Column("LastUsed", T.TimestampNTZType()),
    _s("Status", True, ("Trusted", "Suspicious", "Blocked")),
    _s("RiskTag", True, LOW_MEDIUM_HIGH),
), (ForeignKey("CustomerID", "bank_customer", "CustomerID"),))

AUTH_LOG = Table("auth_log", "AuthenticationLog", "AuthLogID", (
    _id("AuthLogID"),
    _id("CustomerID"),
    _id("TransactionID", required=False),
    _s("AuthType", True, ("OTP", "Biometric", "Password")),
    Column("AuthDate", T.TimestampNTZType(), True),
    _s("Status", True, ("Success", "Failed", "Pending")),
    _s("OTPCode"),
    _s("BiometricData"),
    _id("DeviceID", required=False),
    _s("RiskTag", True, LOW_MEDIUM_HIGH),
), (
    ForeignKey("CustomerID", "bank_customer", "CustomerID"),
    ForeignKey("DeviceID", "device", "DeviceID"),
    ForeignKey("TransactionID", "payment", "TransactionID"),
))

PAYMENT = Table("payment", "PaymentTransaction", "TransactionID", (
    _id("TransactionID"),
    _id("AccountID"),
    _id("CardID", required=False),
    _id("MerchantID"),
    Column("Amount", MONEY, True),
    Column("TransactionDate", T.TimestampNTZType(), True),
    _s("TransactionType", True, ("Online", "POS", "ATM", "Transfer", "Refund")),
    _s("Status", True, ("Completed", "Pending", "Declined")),
    _id("DeviceID", required=False),
    _id("AuthLogID", required=False),
    _s("RiskTag", True, LOW_MEDIUM_HIGH),
), (
    ForeignKey("AccountID", "bank_account", "AccountID"),
    ForeignKey("CardID", "card", "CardID"),
    ForeignKey("MerchantID", "merchant", "MerchantID"),
    ForeignKey("DeviceID", "device", "DeviceID"),
    ForeignKey("AuthLogID", "auth_log", "AuthLogID"),
))

FRAUD_ALERT = Table("fraud_alert", "FraudAlert", "AlertID", (
    _id("AlertID"),
    _id("TransactionID", required=False),
    _id("CustomerID"),
    _id("DeviceID", required=False),
    _id("AuthLogID", required=False),
    _s("AlertType", True),
    Column("AlertDate", T.TimestampNTZType(), True),
    Column("RiskScore", T.IntegerType(), True, value_range=(0, 100)),
    _s("Status", True, ("Open", "Resolved", "False")),
    _s("RiskTag", True, LOW_MEDIUM_HIGH),
), (
    ForeignKey("CustomerID", "bank_customer", "CustomerID"),
    ForeignKey("TransactionID", "payment", "TransactionID"),
    ForeignKey("DeviceID", "device", "DeviceID"),
    ForeignKey("AuthLogID", "auth_log", "AuthLogID"),
))

# The eight tables in the order the reports list them.
TABLES: tuple[Table, ...] = (CUSTOMER, ACCOUNT, CARD, MERCHANT, DEVICE, AUTH_LOG, PAYMENT, FRAUD_ALERT)
BY_STORED = {t.stored: t for t in TABLES}
BY_SOURCE = {t.source: t for t in TABLES}

# The five declared unique columns, in report order.
UNIQUE_COLUMNS: tuple[tuple[str, str], ...] = (
    ("bank_customer", "Email"),
    ("bank_customer", "CCCD_Passport"),
    ("bank_account", "AccountNumber"),
    ("card", "CardNumber"),
    ("device", "DeviceFingerprint"),
)

# The fifteen declared references, in report order: (child table, column, parent table, parent key).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("bank_account", "CustomerID", "bank_customer", "CustomerID"),
    ("card", "AccountID", "bank_account", "AccountID"),
    ("payment", "AccountID", "bank_account", "AccountID"),
    ("payment", "CardID", "card", "CardID"),
    ("payment", "MerchantID", "merchant", "MerchantID"),
    ("payment", "DeviceID", "device", "DeviceID"),
    ("payment", "AuthLogID", "auth_log", "AuthLogID"),
    ("device", "CustomerID", "bank_customer", "CustomerID"),
    ("auth_log", "CustomerID", "bank_customer", "CustomerID"),
    ("auth_log", "DeviceID", "device", "DeviceID"),
    ("auth_log", "TransactionID", "payment", "TransactionID"),
    ("fraud_alert", "CustomerID", "bank_customer", "CustomerID"),
    ("fraud_alert", "TransactionID", "payment", "TransactionID"),
    ("fraud_alert", "DeviceID", "device", "DeviceID"),
    ("fraud_alert", "AuthLogID", "auth_log", "AuthLogID"),
)


def required_columns(exclude: tuple[str, ...] = NULL_CHECK_EXCLUDED) -> list[tuple[str, str]]:
    """(stored table, column) for every required column, less the excluded names, in report order."""
    return [(t.stored, c.name) for t in TABLES for c in t.columns
            if c.required and c.name not in exclude]


def listed_columns() -> list[tuple[str, str, tuple[str, ...]]]:
    """(stored table, column, allowed values) for every enumerated column, in report order."""
    return [(t.stored, c.name, c.allowed) for t in TABLES for c in t.columns if c.allowed]


def ranged_columns() -> list[tuple[str, str, tuple[int, int]]]:
    return [(t.stored, c.name, c.value_range) for t in TABLES for c in t.columns if c.value_range]


def width_columns() -> list[tuple[str, str, str]]:
    """(stored table, column, kind) for every width rule: 'chars' for strings, 'money' for decimals."""
    out = []
    for t in TABLES:
        for c in t.columns:
            if c.width is not None:
                out.append((t.stored, c.name, "chars"))
            elif c.dtype == MONEY:
                out.append((t.stored, c.name, "money"))
    return out
