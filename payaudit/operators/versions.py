"""What changed between two versions of a table.

Both versions are summed up per range of keys first: a few numbers for each range, added up where the
rows are read. Only rows of ranges whose sums differ are shuffled and compared one by one, so the cost
of comparing follows the size of the change.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payaudit import contract as C
from payaudit.operators.joins import sent_if_few

CHANGE = "Change"
# Keys in one range.
RANGE_KEYS = 1_000


def _differs(columns: Sequence[str], weight: Column) -> Column:
    """An aggregate over signed rows: whether the added rows hold other values than the removed ones.

    Row hashes are summed in two halves, so that no sum overflows. As hashes skip NULLs, each column's
    being NULL is hashed too; otherwise a value that moves to an empty column would go unnoticed.
    """
    row = F.xxhash64(*[part for c in columns for part in (F.col(c).isNull(), F.col(c))])
    halves = F.shiftright(row, 32), row.bitwiseAND(F.lit(0xFFFFFFFF))
    return (F.sum(weight * halves[0]) != 0) | (F.sum(weight * halves[1]) != 0)


def row_changes(before: DataFrame, after: DataFrame, key: str, range_keys: int = RANGE_KEYS) -> DataFrame:
    """The rows that turn one version into the other, with `Change`: how often a row is added (above 0) or removed.

    Both versions have the same columns, `key` being a whole number. Rows may repeat, and keys may be
    NULL or repeat. Equal versions give no rows.
    """
    names = before.columns
    signed = (before.withColumn(CHANGE, F.lit(-1).cast("long"))
              .unionByName(after.select(names).withColumn(CHANGE, F.lit(1).cast("long")))
              .withColumn("_range", F.coalesce(F.floor(F.col(key) / range_keys), F.lit(-1)).cast("long")))
    changed = sent_if_few(signed.groupBy("_range").agg(_differs(names, F.col(CHANGE)).alias("differs"), F.sum(CHANGE).alias("rows"))
                          .filter("differs OR rows <> 0").select("_range"))
    return (signed.join(changed, "_range", "left_semi").groupBy(names).agg(F.sum(CHANGE).alias(CHANGE))
            .filter(F.col(CHANGE) != 0))


def changed_keys(changes: DataFrame, table: C.Table) -> DataFrame:
    """Each changed key of a table once: Table, Key, Removed and Added (rows), and Columns.

    Columns names the columns whose values differ between the removed and the added rows, in the
    table's order, copies of a row counting once; it is NULL for a key whose rows were only added or
    only removed.
    """
    once = F.signum(F.col(CHANGE)).cast("long")
    removed, added = (F.sum(F.greatest(sign * F.col(CHANGE), F.lit(0))) for sign in (-1, 1))
    other = [c for c in table.names if c != table.key]
    found = changes.groupBy(F.col(table.key).cast("long").alias("Key")).agg(
        removed.alias("Removed"), added.alias("Added"), F.array(*[F.when(_differs([c], once), F.lit(c)) for c in other]).alias("Columns"))
    both = (F.col("Removed") > 0) & (F.col("Added") > 0)
    return found.select(F.lit(table.source).alias("Table"), "Key", "Removed", "Added",
                        F.when(both, F.array_compact("Columns")).alias("Columns"))
