"""Customers registered twice: records of one person under different keys, found by their values.

No single value decides, as any may be misspelt or missing. Records that agree in one telling way (see
`_meeting_keys`) are compared in all values. How much an agreement counts is learned from the compared
pairs themselves: expectation-maximisation splits the patterns of agreement into those of one person and
those of two, without any labelled examples.
"""

from __future__ import annotations

import unicodedata

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payaudit.functions import exprs as X
from payaudit.operators.joins import sent_if_few
from payaudit.sources.workspace import shared_dir

# Latin letters with marks, and what is left of them without.
_MARKED = [chr(c) for c in range(0xC0, 0x1F00) if unicodedata.normalize("NFD", chr(c))[0].isascii() and chr(c).isalpha()]
_PLAIN = [unicodedata.normalize("NFD", c)[0] for c in _MARKED]
VALUES = ("name", "phone", "address", "birth", "email", "cccd")
# Records that share a meeting key with more than so many others must also share half of their name.
CROWDED = 50
LEVELS = 4  # of agreement: 0 missing, 1 different, 2 close, 3 equal


def without_marks(c: str | Column) -> Column:
    """Latin letters without accents and other marks, also where these are separate characters."""
    text = F.translate(c, "".join(_MARKED) + "Đđ", "".join(_PLAIN) + "Dd")
    return F.when(F.octet_length(c) == F.char_length(c), X.col(c)).otherwise(F.regexp_replace(text, r"\p{M}", ""))


def _comparable(customers: DataFrame) -> DataFrame:
    def tidy(text: Column) -> Column:
        plain = F.btrim(F.regexp_replace(F.lower(without_marks(text)), r"\s+", " "))
        return F.when(plain != "", plain)
    return customers.filter("CustomerID IS NOT NULL").select(
        F.col("CustomerID").cast("long").alias("id"), tidy(F.concat_ws(" ", "FirstName", "LastName")).alias("name"),
        F.nullif(F.regexp_replace("Phone", r"[^0-9]", ""), F.lit("")).alias("phone"), tidy(F.col("Address")).alias("address"),
        F.date_format("DateOfBirth", "yyyyMMdd").alias("birth"), tidy(F.col("Email")).alias("email"), tidy(F.col("CCCD_Passport")).alias("cccd"))


def _half(text: str, second: bool) -> Column:
    middle = F.floor(F.char_length(text) / 2).cast("int")
    return F.substring(text, middle + 1, F.char_length(text)) if second else F.substring(text, F.lit(1), middle)


def _meeting_keys() -> Column:
    """What two records of one person share when one of phone, address and birth date is right and another nearly so."""
    telling = [["phone"], ["address"], ["email"], ["cccd"], ["birth", F.translate("address", "0123456789", "")],
               ["birth", _half("phone", False)], ["birth", _half("phone", True)]]
    keys = []
    for n, values in enumerate(telling):
        known = F.lit(True)
        for v in values:
            known &= (F.col(v) if isinstance(v, str) else v).isNotNull()
        keys.append(F.when(known, F.xxhash64(F.lit(n), *values)))
    return F.filter(F.array(*keys), lambda k: k.isNotNull())


def compared_pairs(records: DataFrame) -> DataFrame:
    """Pairs a < b of records that meet, with their level of agreement in each of VALUES."""
    keyed = records.select("id", "name", F.explode(_meeting_keys()).alias("key"))
    # Most keys are held by one record only, which meets nobody there.
    shared = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("key", (F.col("n") > CROWDED).alias("crowded"))
    halves = F.array(F.xxhash64("key", F.lit(1), _half("name", False)), F.xxhash64("key", F.lit(2), _half("name", True)))
    met = keyed.join(shared, "key").select("id", F.explode(F.when(F.col("crowded"), halves).otherwise(F.array("key"))).alias("key"))
    pairs = met.toDF("a", "key").join(met.toDF("b", "key"), "key").filter("a < b").select("a", "b").distinct()
    left, right = (records.select(F.col("id").alias(side), *[F.col(v).alias(f"{v}_{side}") for v in VALUES]) for side in "ab")

    def level(value: str) -> Column:
        a, b = F.col(f"{value}_a"), F.col(f"{value}_b")
        close = F.substring(a, 1, 6) == F.substring(b, 1, 6) if value == "birth" else F.levenshtein(a, b, 1) >= 0
        return F.when(a.isNull() | b.isNull(), 0).when(a == b, 3).when(close, 2).otherwise(1).alias(value)

    return pairs.join(left, "a").join(right, "b").select("a", "b", *map(level, VALUES))


def match_chances(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """The chance that a pair with each pattern of agreement is one person, by expectation-maximisation.

    Missing values say nothing. Both kinds of pairs start from what is plausible, which also counts as a few pairs.
    """
    start = np.array([[0, .1, .3, .6], [0, .8, .1, .1]])  # of one person, of two
    odds = np.repeat(start[:, None, :], patterns.shape[1], axis=1)
    kind = np.array([.5, .5])
    for _ in range(rounds):
        weight = np.log(kind)[:, None] + sum(np.where(patterns[:, v] > 0, np.log(np.maximum(odds[:, v, patterns[:, v]], 1e-12)), 0)
                                             for v in range(patterns.shape[1]))
        chance = np.exp(weight - np.logaddexp(*weight))
        for v in range(patterns.shape[1]):
            for k in (0, 1):
                seen = np.bincount(patterns[:, v], counts * chance[k], LEVELS) + 5 * start[k]
                odds[k, v, 1:] = seen[1:] / seen[1:].sum()
        kind = (chance * counts).sum(axis=1) + 5
        kind /= kind.sum()
    return chance[0]


def match_duplicate_customers(customers: DataFrame, least: float = 0.9) -> DataFrame:
    """Pairs of records that are one person with a chance of at least `least`. Columns: CustomerID (the smaller), DuplicateID.

    Records equal in all compared values are each paired with the smallest of them only, which then stands
    for them all, so a value that many copies share makes no more pairs than there are copies.
    """
    spark = customers.sparkSession
    shared_dir(spark)
    records = _comparable(customers).checkpoint()
    same = records.groupBy(*VALUES).agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("n")).checkpoint()
    known = F.size(F.filter(F.array(*VALUES), lambda v: v.isNotNull())) >= 3
    alike = [F.col(f"r.{v}").eqNullSafe(F.col(f"s.{v}")) for v in VALUES]
    copies = (records.alias("r").join(sent_if_few(same.filter((F.col("n") > 1) & known)).alias("s"), alike).filter("s.id < r.id")
              .select(F.col("s.id").alias("first"), "r.id"))
    pairs = compared_pairs(same.select("id", *VALUES)).checkpoint()
    patterns = pairs.groupBy(*VALUES).agg(F.count(F.lit(1)).alias("n")).collect()  # at most LEVELS ** 6 rows
    if not patterns:
        return copies.toDF("CustomerID", "DuplicateID")
    table = np.array(patterns, "i8")
    chances = match_chances(table[:, :-1], table[:, -1])
    chosen = spark.createDataFrame([tuple(map(int, row[:-1])) for row, c in zip(table, chances) if c >= least], ", ".join(f"{v} int" for v in VALUES))
    found = pairs.join(F.broadcast(chosen), list(VALUES), "left_semi").select("a", "b")
    return found.union(copies).toDF("CustomerID", "DuplicateID").distinct()
