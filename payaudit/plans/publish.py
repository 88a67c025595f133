"""The consistent part of the eight tables: sound rows whose references all lead to other kept rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payaudit import contract as C
from payaudit.functions import exprs as X
from payaudit.operators import checks as Q
from payaudit.operators.joins import union_all
from payaudit.sources.workspace import shared_dir

# Payments and logs cite each other; every other table only cites tables before it in this order.
BEFORE_CYCLE = (C.CUSTOMER, C.ACCOUNT, C.CARD, C.MERCHANT, C.DEVICE)
CYCLE = (C.AUTH_LOG, C.PAYMENT)


def _row_rules(table: C.Table) -> list[Q.Rule]:
    required = Q.null_rules([(table.stored, c.name) for c in table.columns if c.required])
    others = Q.format_rules() + Q.allowed_rules() + Q.range_rules() + Q.width_rules()
    return required + [r for r in others if r.table == table.stored]


def _later_holders(rows: DataFrame, key: str, column: str) -> DataFrame:
    """Keys of the rows whose value in a unique column some row with a smaller key holds too.

    Texts of printable ASCII characters are equal if their lower-case forms are. Only texts that equal one with other
    characters are grouped by their collation, which sorts them and takes far longer.
    """
    def later(held: DataFrame) -> DataFrame:
        shared = (held.groupBy("value").agg(F.min("key").alias("first"), F.max("key").alias("last"))
                  .filter("last > first").select("value", "first"))
        return held.join(shared, "value").filter("key > first").select("key")

    held = rows.select(F.col(key).cast("long").alias("key"), F.col(column).cast("string").alias("value")).dropna()
    ascii_only = F.col("value").rlike(r"\A[ -~]*\z")
    found = later(held.filter(ascii_only).withColumn("value", F.lower("value")))
    others = held.filter(~ascii_only)
    if others.isEmpty():
        return found
    collated = X.collation_key("value").alias("value")
    return found.unionByName(later(held.select("key", collated).join(others.select(collated), "value", "left_semi")))


def judged_keys(rows: DataFrame, table: C.Table) -> DataFrame:
    """One row per non-NULL key: key, unsound, and its references.

    Copies of a row count once. A key that differing rows hold is unsound, as none of them can be preferred.
    """
    broken = " OR ".join(f"({Q.predicate_sql(r)})" for r in _row_rules(table))
    references = [fk.column for fk in table.foreign_keys]
    keys = (rows.filter(F.col(table.key).isNotNull())
            .select(F.col(table.key).cast("long").alias("key"), F.expr(broken).alias("broken"),
                    F.xxhash64(*rows.columns).alias("version"), *[F.col(c).cast("long").alias(f"to_{c}") for c in references])
            .groupBy("key").agg((F.bool_or("broken") | (F.min("version") != F.max("version"))).alias("unsound"),
                                *[F.min(f"to_{c}").alias(c) for c in references]))
    unique = [c.name for c in table.columns if c.unique]
    if not unique:
        return keys
    later = union_all([_later_holders(rows, table.key, c) for c in unique]).distinct().withColumn("later", F.lit(True))
    return keys.join(later, "key", "left").withColumn("unsound", F.col("unsound") | F.col("later").isNotNull()).drop("later")


def _supported(keys: DataFrame, table: C.Table, kept: Mapping[str, DataFrame]) -> DataFrame:
    """The sound keys whose references to the tables in `kept` all name a kept key."""
    sound = keys.filter("NOT unsound")
    cited = [fk for fk in table.foreign_keys if fk.parent in kept]
    if not cited:
        return sound
    pairs = ", ".join(f"struct('{fk.parent}' AS parent, {fk.column} AS ref)" for fk in cited)
    parents = union_all([kept[p].select(F.lit(p).alias("parent"), F.col("key").alias("ref")) for p in {fk.parent for fk in cited}])
    dangling = (sound.selectExpr("key", f"inline(array({pairs}))").filter("ref IS NOT NULL")
                .join(parents, ["parent", "ref"], "left_anti").select("key").distinct())
    return sound.join(dangling, "key", "left_anti")


def _supported_chains(links: DataFrame) -> DataFrame:
    """Nodes from which following `next` never leaves the given nodes. Columns: node, next.

    Each round drops the nodes whose `next` is gone and moves the others' `next` twice as far, so the
    rounds grow with the logarithm of the longest chain. A round that drops none is the last: were there
    a longer way out, the nodes further along it would have been dropped in that round.
    """
    links = links.checkpoint()
    before, now = None, links.count()
    while now != before:
        ahead = links.select(F.col("node").alias("next"), F.col("next").alias("hop"))
        moved = links.filter("next IS NOT NULL").join(ahead, "next").select("node", F.col("hop").alias("next"))
        links = links.filter("next IS NULL").unionByName(moved).checkpoint()
        before, now = now, links.count()
    return links


def removed_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every key outside the largest consistent part of the tables. Columns: Table, Key, Unsound.

    Unsound is false where only a missing or removed parent removes the key.
    """
    shared_dir(next(iter(tables.values())).sparkSession)
    keys = {t.stored: judged_keys(tables[t.stored], t).checkpoint() for t in C.TABLES}
    kept: dict[str, DataFrame] = {}
    for t in BEFORE_CYCLE:
        kept[t.stored] = _supported(keys[t.stored], t, kept).select("key").checkpoint()
    names = [t.stored for t in CYCLE]
    links = []
    for t in CYCLE:
        fk = next(fk for fk in t.foreign_keys if fk.parent in names)
        links.append(_supported(keys[t.stored], t, kept).selectExpr(
            f"struct('{t.stored}' AS table, key) AS node",
            f"IF({fk.column} IS NULL, NULL, struct('{fk.parent}' AS table, {fk.column} AS key)) AS next"))
    chains = _supported_chains(union_all(links))
    for name in names:
        kept[name] = chains.filter(F.col("node.table") == name).select("node.key")
    kept["fraud_alert"] = _supported(keys["fraud_alert"], C.FRAUD_ALERT, kept).select("key")
    return union_all([keys[t.stored].join(kept[t.stored], "key", "left_anti")
                      .select(F.lit(t.source).alias("Table"), F.col("key").alias("Key"), F.col("unsound").alias("Unsound"))
                      for t in C.TABLES])


def without_removed(rows: DataFrame, table: C.Table, removed: DataFrame) -> DataFrame:
    """One unchanged row for every key that isn't removed."""
    gone = removed.filter(F.col("Table") == table.source).select(F.col("Key").alias(table.key))
    return (rows.filter(F.col(table.key).isNotNull()).join(gone, table.key, "left_anti")
            .select(rows.columns).dropDuplicates([table.key]))
