"""Join helpers that keep NULL keys and hot keys from piling into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payaudit.sources.workspace import shared_dir

# Keys or values of up to some ten bytes each, a few tens of MB.
MOST_SENT = 500_000


def left_join_nonnull(left: DataFrame, right: DataFrame, key: str, cols: Sequence[str],
                      rename: dict[str, str] | None = None, spread_by: Sequence[str] | None = None) -> DataFrame:
    """Left join `left` to `right[key, *cols]` on a nullable long key.

    Rows whose key is NULL never match, but a join on the key alone would hash them all to one task.
    A second join column equals the key where there is one and otherwise a hash of the row's
    `spread_by` columns (all by default), which deals those rows out over all tasks.
    """
    rename = rename or {}
    picked = (right.filter(F.col(key).isNotNull())
              .select(key, F.col(key).cast("long").alias("_spread"), *[F.col(c).alias(rename.get(c, c)) for c in cols]))
    spread = F.coalesce(F.col(key).cast("long"), F.xxhash64(*(spread_by or left.columns)))
    return left.withColumn("_spread", spread).join(picked, [key, "_spread"], "left").drop("_spread")


def sent_if_few(df: DataFrame, most: int = MOST_SENT) -> DataFrame:
    """`df` stored as it is now and, with at most `most` rows, sent whole to every task that joins it.

    Which keys are faulty is known only once they are found. Were they planned as a large table, each join
    with them would first move all rows of the other side.
    """
    shared_dir(df.sparkSession)
    df = df.checkpoint()
    return F.broadcast(df) if df.count() <= most else df


def union_all(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
