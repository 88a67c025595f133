"""Encrypting the card, account, identity and authentication secrets in the tables.

Values are encrypted by AES in GCM mode. The nonce is a keyed hash of the value, so a value always has the
same text in columns declared unique, which keep their duplicates visible to the checks. In the other
columns the row's key enters the hash as well, so that equal values differ. Keys are derived from one
secret; they reach the tasks as values of a one-row table and never stand in a query's plan.
"""

from __future__ import annotations

import hashlib
import hmac
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payaudit import contract as C
from payaudit.operators.joins import union_all

# Stored table -> columns that are to be stored encrypted.
SENSITIVE = {"bank_customer": ("CCCD_Passport",), "bank_account": ("AccountNumber",), "card": ("CardNumber", "CVV"),
             "auth_log": ("OTPCode", "BiometricData")}
_BLOCK = 64  # bytes of a SHA-256 block


class Cipher:
    """Column expressions that encrypt and decrypt with keys derived from `secret`."""

    def __init__(self, spark: SparkSession, secret: str):
        if not secret:
            raise ValueError("the secret is empty")
        derive = lambda use: hmac.digest(secret.encode(), use, "sha256")
        mac = derive(b"nonce").ljust(_BLOCK, b"\0")
        inner, outer = (bytes(b ^ pad for b in mac) for pad in (0x36, 0x5C))
        keys = spark.createDataFrame([(bytearray(derive(b"encryption")), bytearray(inner), bytearray(outer))], "key binary, inner binary, outer binary")
        self._key, self._inner, self._outer = (keys.select(c).scalar() for c in keys.columns)

    def _nonce(self, message: Column) -> Column:
        """The first 12 bytes of the message's HMAC."""
        digest = lambda pad, data: F.unhex(F.sha2(F.concat(pad, data), 256))
        return F.substring(digest(self._outer, digest(self._inner, message)), 1, 12)

    def encrypt(self, table: C.Table, column: str) -> Column:
        label = F.lit(f"{table.source}.{column}")
        if not table.column(column).unique:
            label = F.concat_ws(":", label, F.col(table.key).cast("string"))
        value = F.col(column).cast("binary")
        nonce = self._nonce(F.concat(label.cast("binary"), F.lit(b"\0"), value))
        return F.base64(F.aes_encrypt(value, self._key, F.lit("GCM"), F.lit("DEFAULT"), nonce))

    def decrypt(self, column: str) -> Column:
        """The value as it was; a text that this secret did not make is an error."""
        return F.aes_decrypt(F.unbase64(F.col(column)), self._key, F.lit("GCM")).cast("string")


def encrypted_tables(tables: Mapping[str, DataFrame], cipher: Cipher) -> dict[str, DataFrame]:
    """The tables with their sensitive columns encrypted and everything else as it was. NULL stays NULL."""
    return {name: tables[name].withColumns({c: cipher.encrypt(C.BY_STORED[name], c) for c in columns}) for name, columns in SENSITIVE.items()}


def restored_tables(tables: Mapping[str, DataFrame], cipher: Cipher) -> dict[str, DataFrame]:
    """The original tables, from encrypted ones and the same secret."""
    return {name: tables[name].withColumns({c: cipher.decrypt(c) for c in columns}) for name, columns in SENSITIVE.items()}


def encrypted_values(encrypted: Mapping[str, DataFrame]) -> DataFrame:
    """Every encrypted value once per key. Columns: Table, Column, Key, Encrypted."""
    parts = []
    for name, columns in SENSITIVE.items():
        table = C.BY_STORED[name]
        values = F.explode(F.create_map(*[x for c in columns for x in (F.lit(c), F.col(c))])).alias("Column", "Encrypted")
        parts.append(encrypted[name].select(F.col(table.key).cast("long").alias("Key"), values).filter("Encrypted IS NOT NULL").distinct()
                     .select(F.lit(table.source).alias("Table"), "Column", "Key", "Encrypted"))
    return union_all(parts)
