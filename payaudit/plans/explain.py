"""Why quality rules fail: the column values under which a rule's failing rows pile up.

A condition is one column with one value. An explanation is a set of up to three conditions that many
failing rows meet, and under which failures are much more frequent than in the whole table. Values that
few failing rows hold cannot be part of one. Without them the rows of a table shrink to a small number
of distinct patterns, and all sets are counted on those.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payaudit import contract as C
from payaudit.functions import exprs as X
from payaudit.operators import checks as Q
from payaudit.operators.joins import left_join_nonnull, sent_if_few, union_all
from payaudit.plans.reports import source_rules
from payaudit.sources.workspace import shared_dir


def with_failures(tables: Mapping[str, DataFrame], table: C.Table, rules: Sequence[tuple[int, Q.Rule]]) -> DataFrame:
    """Rows of a table with `fails`: the numbers of the rules that each breaks."""
    rows, marks = tables[table.stored], []
    for number, rule in rules:
        flag = f"_fails_{number}"
        if rule.kind == "fk":
            parent, key = rule.arg
            orphans = Q.orphan_keys(rows, rule.column, tables[parent], key).select(F.col("key").alias(rule.column), F.lit(True).alias(flag))
            rows = left_join_nonnull(rows, sent_if_few(orphans), rule.column, [flag], spread_by=[table.key])
        elif rule.kind == "unique":
            value = X.collation_key(rule.column, rule.arg)
            groups = Q.duplicated_values(tables[table.stored], rule.column, rule.arg)
            nulls = groups.filter("value IS NULL").select(F.count(F.lit(1)) > 0).scalar()
            shared = groups.filter("value IS NOT NULL").select(F.col("value").alias("_value"), F.lit(True).alias("_shared"))
            rows = (rows.withColumn("_value", value).join(sent_if_few(shared), "_value", "left")
                    .withColumn(flag, F.coalesce("_shared", F.col(rule.column).isNull() & nulls)).drop("_value", "_shared"))
        else:
            rows = rows.withColumn(flag, Q.row_predicate(rule))
        marks.append(F.when(F.col(flag), F.lit(number)))
    return rows.select(*table.names, F.filter(F.array(*marks), lambda m: m.isNotNull()).alias("fails"))


def _condition(column: C.Column) -> Column:
    """The condition that a row meets in this column, as text. Times count by calendar day."""
    value = F.col(column.name)
    shown = (F.to_date(value) if isinstance(column.dtype, T.TimestampNTZType) else value).cast("string")
    return F.coalesce(F.concat(F.lit(f"{column.name}="), shown), F.lit(f"{column.name} is NULL"))


def _sets(items: str) -> Column:
    """All sets of one to three of the items, in their order."""
    after = lambda i: F.slice(items, i + 2, F.size(items))
    pairs = F.flatten(F.transform(items, lambda a, i: F.transform(after(i), lambda b: F.array(a, b))))
    triples = F.flatten(F.flatten(F.transform(items, lambda a, i: F.transform(
        after(i), lambda b, j: F.transform(F.slice(items, i + j + 3, F.size(items)), lambda c: F.array(a, b, c))))))
    return F.concat(F.transform(items, lambda a: F.array(a)), pairs, triples)


def explain_failed_checks(tables: Mapping[str, DataFrame], rules: Sequence[Q.Rule] | None = None,
                          fewest: int = 5, share: int = 10, lift: int = 2) -> DataFrame:
    """Explanations of every failing rule (by default those of the quality report).

    An explanation holds for at least `fewest` and `share` % of the rule's failing rows, and failures are
    at least `lift` times as frequent under it as in the table. One that contains a smaller explanation is left
    out. The table's key and the rule's own column take no part; repeated rows count each time.
    Columns: Table, Column, Check, Conditions (ascending), Failing, Rows (failing and all rows meeting them).
    """
    shared_dir(next(iter(tables.values())).sparkSession)
    numbered = list(enumerate(rules or source_rules()))
    parts = []
    for table in C.TABLES:
        own = [(i, r) for i, r in numbered if r.table == table.stored]
        if own:
            conditions = F.array_sort(F.array(*[_condition(c) for c in table.columns if c.name != table.key]))
            parts.append(with_failures(tables, table, own).select(F.lit(table.stored).alias("table"), "fails", conditions.alias("items")))
    rows = union_all(parts)

    columns = F.create_map(*[F.lit(x) for i, r in numbered for x in (i, r.column)])
    others = F.filter("items", lambda item: ~(item.startswith(F.concat(columns[F.col("rule")], F.lit("=")))
                                              | (item == F.concat(columns[F.col("rule")], F.lit(" is NULL")))))
    failing = rows.filter(F.size("fails") > 0).select("table", "items", F.explode("fails").alias("rule"))
    totals = failing.groupBy("table", "rule").agg(F.count(F.lit(1)).alias("failures")).checkpoint()  # a row per rule
    enough = lambda n: (n >= fewest) & (100 * n >= share * F.col("failures"))
    # Each column has few values that so large a share of a rule's failing rows hold.
    known = (failing.select("table", "rule", F.explode(others).alias("item")).groupBy("table", "rule", "item").agg(F.count(F.lit(1)).alias("n"))
             .join(F.broadcast(totals), ["table", "rule"]).filter(enough(F.col("n")))
             .groupBy("table").agg(F.collect_set("item").alias("known")).checkpoint())
    patterns = (rows.join(F.broadcast(known), "table", "left").withColumn("items", F.array_intersect("items", F.coalesce("known", F.array())))
                .groupBy("table", "items", "fails").agg(F.count(F.lit(1)).alias("n")).checkpoint())

    found = (patterns.select("table", "items", "n", F.explode("fails").alias("rule")).withColumn("items", others)
             .select("table", "rule", "n", F.explode(_sets("items")).alias("set")).groupBy("table", "rule", "set").agg(F.sum("n").alias("Failing"))
             .join(F.broadcast(totals), ["table", "rule"]).filter(enough(F.col("Failing"))))
    # Every failing row meets at most a few hundred sets, so few sets reach the share.
    everywhere = (patterns.select("table", "n", F.explode(_sets("items")).alias("set")).groupBy("table", "set").agg(F.sum("n").alias("Rows")))
    sizes = patterns.groupBy("table").agg(F.sum("n").alias("size"))
    wide = lambda c: F.col(c).cast("decimal(19,0)")
    good = (found.join(everywhere, ["table", "set"]).join(F.broadcast(sizes), "table")
            .filter(wide("Failing") * wide("size") >= lift * wide("failures") * wide("Rows")).checkpoint())
    smaller = good.groupBy("rule").agg(F.collect_list("set").alias("sets"))
    inside = F.exists("sets", lambda s: (F.size(s) < F.size("set")) & (F.size(F.array_except(s, F.col("set"))) == 0))
    names = F.create_map(*[x for i, r in numbered for x in (F.lit(i), F.struct(
        F.lit(C.BY_STORED[r.table].source).alias("Table"), F.lit(r.column).alias("Column"), F.lit(r.check).alias("Check")))])
    return (good.join(smaller, "rule").filter(~inside).withColumn("named", names[F.col("rule")])
            .select("named.*", F.col("set").alias("Conditions"), "Failing", "Rows"))
