"""Finding references between tables from their values, as a check on the declared ones.

A column refers to a key if nearly all its values are values of that key. Surrogate keys count up from 1
in every table, so a column's values may lie within several keys; it refers to the one that it has most
in common with, out of all values of both. One pass makes a mergeable sketch of every column's values. The sketches
tell which keys can hold a column's values, and only those are compared exactly.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payaudit import contract as C
from payaudit.operators.joins import union_all
from payaudit.sources.workspace import shared_dir

# Sketches keep 2 ** 12 values; a share of 0.9 is then off by 0.01 or so.
_SKETCH_BITS, _MARGIN = 12, 0.05


def discover_foreign_keys(tables: Mapping[str, DataFrame], least: float = 0.9, compared: int = 3) -> DataFrame:
    """For each whole-number column, the table key that it refers to, if any.

    `least` is the share of the column's distinct values that the key must hold; the `compared` keys that
    fit best by their sketches are compared exactly. Columns: Table, Column, Parent, ParentKey, Values
    (distinct, non-NULL), Matched (those that the key holds), Overlap (common values among all of both) and
    Declared (whether the tables' contract declares the reference). Columns without values refer to nothing.
    """
    shared_dir(next(iter(tables.values())).sparkSession)
    own = [C.BY_STORED[name] for name in tables]
    ids = [(t, c.name) for t in own for c in t.columns if isinstance(c.dtype, T.LongType)]
    name = lambda table, column: F.struct(F.lit(table.source).alias("table"), F.lit(column).alias("column"))
    values = union_all([tables[t.stored].select(F.explode(F.create_map(*[x for o, c in ids if o is t for x in (name(t, c), F.col(c))])).alias("of", "value"))
                        for t in own]).filter("value IS NOT NULL").distinct().checkpoint()
    keys = F.array(*[name(t, t.key) for t in own])
    sketches = values.groupBy("of").agg(F.theta_sketch_agg("value", _SKETCH_BITS).alias("sketch"), F.count(F.lit(1)).alias("n")).checkpoint()
    # There is one sketch of some 32 KB per column, so all keys' sketches fit in a row.
    parents = sketches.filter(F.array_contains(keys, F.col("of"))).agg(F.collect_list(F.struct("of", "sketch", "n"))).scalar()
    common = F.theta_sketch_estimate(F.theta_intersection("sketch", F.col("parent.sketch")))
    best = F.row_number().over(Window.partitionBy("of").orderBy(F.desc(F.col("common") / (F.col("n") + F.col("parent.n") - F.col("common"))), "parent.of"))
    likely = (sketches.filter(~F.array_contains(keys, F.col("of"))).withColumn("parent", F.explode(parents)).withColumn("common", common)
              .filter(F.col("common") >= (least - _MARGIN) * F.col("n")).withColumn("best", best).filter(F.col("best") <= compared)
              .select("of", "n", F.col("parent.of").alias("parent"), F.col("parent.n").alias("parent_n")))
    held = values.select(F.col("of").alias("parent"), "value").filter(F.array_contains(keys, F.col("parent")))
    exact = (values.join(F.broadcast(likely), "of").join(held, ["parent", "value"]).groupBy("of", "n", "parent", "parent_n")
             .agg(F.count(F.lit(1)).alias("matched")).filter(F.col("matched") >= least * F.col("n"))
             .withColumn("Overlap", F.col("matched") / (F.col("n") + F.col("parent_n") - F.col("matched"))))
    first = F.row_number().over(Window.partitionBy("of").orderBy(F.desc("Overlap"), "parent"))
    declared = F.array(*[F.struct(name(C.BY_STORED[t], c).alias("of"), name(C.BY_STORED[p], k).alias("parent")) for t, c, p, k in C.FOREIGN_KEYS])
    return (exact.withColumn("first", first).filter("first = 1")
            .select(F.col("of.table").alias("Table"), F.col("of.column").alias("Column"), F.col("parent.table").alias("Parent"),
                    F.col("parent.column").alias("ParentKey"), F.col("n").alias("Values"), F.col("matched").alias("Matched"), "Overlap",
                    F.array_contains(declared, F.struct("of", "parent")).alias("Declared")))
