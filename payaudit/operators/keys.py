"""Surrogate keys, keyed updates and the payment/authentication link.

Dense consecutive keys need a global order, which a single-partition window would give at the
cost of one task holding everything. Instead the rows are range-partitioned on the order, each
partition numbers its own rows, and a small table of per-partition counts (one row per partition)
turns those local numbers into global ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payaudit import contract as C
from payaudit.functions import exprs as X
from payaudit.sources.workspace import shared_dir

# Low bits of monotonically_increasing_id() that hold the row's position inside its partition.
_ROW_BITS = 33


def dense_rank_by(df: DataFrame, order: Sequence[Column], name: str, start: int = 0,
                  partitions: int | None = None) -> DataFrame:
    """Add `name` = start + 1, 2, 3, ... following `order`, which must be a total order on the rows.

    The numbering is the same whatever the input partitioning. The numbered rows are checkpointed
    to the shared checkpoint folder so that the counts and the rows come from one evaluation.
    """
    spark = df.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_id", F.monotonically_increasing_id()))
    ranged = (ranged.withColumn("_rank_part", F.shiftright("_id", _ROW_BITS))
              .withColumn("_rank_pos", F.col("_id").bitwiseAND(F.lit((1 << _ROW_BITS) - 1)) + 1)
              .drop("_id")
              .checkpoint(eager=True))
    sizes = ranged.groupBy("_rank_part").agg(F.count(F.lit(1)).alias("_rank_n"))
    offsets = sizes.select("_rank_part", (F.sum("_rank_n").over(Window.orderBy("_rank_part").rowsBetween(
        Window.unboundedPreceding, -1))).alias("_rank_before"))
    # One row per partition: its size is bounded by the partition count, not by the data.
    return (ranged.join(F.broadcast(offsets), "_rank_part")
            .withColumn(name, F.lit(start) + F.coalesce(F.col("_rank_before"), F.lit(0)) + F.col("_rank_pos"))
            .drop("_rank_part", "_rank_pos", "_rank_before"))


def choose_existing(rows: DataFrame, parents: DataFrame, key: str, out: str, draw: Column,
                    present: Column | None = None) -> DataFrame:
    """Add `out`: a uniformly chosen distinct non-NULL `key` of `parents`, picked by `draw`.

    Where `present` is false the column is NULL, as it is when the parent has no keys. Keys are
    counted once (one small aggregate); when they are consecutive, as surrogate keys are, the
    choice is the smallest key plus the drawn offset and needs no join. Otherwise the keys are
    numbered densely and the drawn position is joined to its key.
    """
    keys = parents.select(F.col(key).alias("_key")).filter(F.col("_key").isNotNull())
    lo, hi, n = keys.agg(F.min("_key"), F.max("_key"), F.count_distinct("_key")).first()
    keep = F.lit(True) if present is None else present
    if not n:
        return rows.withColumn(out, F.lit(None).cast("long"))
    offset = X.below(draw, int(n))
    if hi - lo + 1 == n:
        return rows.withColumn(out, F.when(keep, F.lit(int(lo)) + offset))
    numbered = dense_rank_by(keys.distinct(), [F.col("_key")], "_choice", start=-1)
    return (rows.withColumn("_choice", F.when(keep, offset))
            .join(numbered.withColumnRenamed("_key", out), "_choice", "left").drop("_choice"))


def assign_surrogate_keys(payments: DataFrame, start: int = 0) -> DataFrame:
    """Consecutive NewID after `start` for each distinct TransactionID, by date (NULL first) then key."""
    distinct = payments.select("TransactionID", "TransactionDate").dropDuplicates(["TransactionID"])
    ranked = dense_rank_by(distinct, [F.col("TransactionDate").asc_nulls_first(),
                                      F.col("TransactionID").asc_nulls_first()], "NewID", start)
    return ranked.select("TransactionID", F.col("NewID").cast("long"))


def update_by_key(df: DataFrame, updates: DataFrame, key: str, column: str) -> DataFrame:
    """Set `column` from `updates` (key, value; unique on key) on rows whose key matches.

    Rows without an update, and every other column, stay as they are; row count is unchanged.
    """
    upd = updates.select(F.col(key), F.col(column).alias("_new"), F.lit(True).alias("_hit"))
    joined = df.join(upd, key, "left")
    return joined.select(*[F.when(F.col("_hit"), F.col("_new")).otherwise(F.col(c)).alias(c) if c == column
                           else F.col(c) for c in df.columns])


def auth_log_links_from_payments(auth_log: DataFrame, payment: DataFrame) -> DataFrame:
    """Point each cited authentication log at the smallest TransactionID citing it."""
    updates = (payment.filter(F.col("AuthLogID").isNotNull()).groupBy("AuthLogID")
               .agg(F.min("TransactionID").alias("TransactionID")))
    return update_by_key(auth_log, updates, "AuthLogID", "TransactionID")


def link_auth_logs(auth_log: DataFrame, payment: DataFrame, k: int = 10, seed: int = 7) -> DataFrame:
    """Point min(k, distinct logs) randomly chosen logs at random payments.

    Logs are chosen without replacement as the k smallest draws over distinct AuthLogIDs, numbered
    across all tasks, so a large k gathers nowhere. Each chosen log takes a payment drawn uniformly from the distinct
    TransactionIDs. Choices depend only on the seed and the keys.
    """
    ids = auth_log.select("AuthLogID").filter(F.col("AuthLogID").isNotNull()).distinct()
    drawn = ids.withColumn("_d", X.draw(seed, "link-log", "AuthLogID"))
    chosen = (dense_rank_by(drawn, [F.col("_d"), F.col("AuthLogID")], "_place")
              .filter(F.col("_place") <= k).select("AuthLogID"))
    picks = choose_existing(chosen, payment, "TransactionID", "TransactionID",
                            X.draw(seed, "link-payment", "AuthLogID"))
    return update_by_key(auth_log, picks.select("AuthLogID", "TransactionID"), "AuthLogID", "TransactionID")


def tag_payment_risk(payment: DataFrame, threshold=C.HIGH_VALUE_THRESHOLD, seed: int = 7) -> DataFrame:
    """RiskTag = High above the threshold, else Low or Medium drawn from the seed and TransactionID."""
    from decimal import Decimal
    high = F.coalesce(F.col("Amount") > F.lit(Decimal(str(threshold))), F.lit(False))
    tag = F.when(high, F.lit("High")).otherwise(X.pick(X.draw(seed, "risk-tag", "TransactionID"), ["Low", "Medium"]))
    return payment.select("TransactionID", "Amount", tag.alias("RiskTag"))
