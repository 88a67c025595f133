"""Data-quality checks: each rule counts the rows or values that break one declared constraint.

All rules of one kind that read the same table are fused into one aggregate over that table, so a
report scans each table once for its row-level rules (nulls, format, value lists, ranges, widths).
Rules that need a shuffle (uniqueness, primary keys, foreign keys) aggregate before they shuffle:
a value held by a third of all rows costs one partial count per task, not a third of the data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payaudit import contract as C
from payaudit.functions import exprs as X
from payaudit.operators.joins import union_all

NULL_CHECK = "Null Check"
UNIQUENESS_CHECK = "Uniqueness Check"
FORMAT_CHECK = "Format Check"
FOREIGN_KEY_CHECK = "Foreign Key Integrity"
ALLOWED_VALUES_CHECK = "Allowed Values Check"
RANGE_CHECK = "Range Check"
PRIMARY_KEY_CHECK = "Primary Key Check"
WIDTH_CHECK = "Width Check"

ROW_KINDS = ("null", "format", "allowed", "range", "width", "money")


@dataclass(frozen=True)
class Rule:
    """One report row: which table and column, which check, and how to judge it."""
    table: str  # stored table name
    column: str
    check: str
    kind: str
    arg: object = None


def null_rules(columns: Sequence[tuple[str, str]] | None = None) -> list[Rule]:
    cols = C.required_columns() if columns is None else columns
    return [Rule(t, c, NULL_CHECK, "null") for t, c in cols]


def uniqueness_rules(collation: str | None = X.UNIQUE_COLLATION) -> list[Rule]:
    return [Rule(t, c, UNIQUENESS_CHECK, "unique", collation) for t, c in C.UNIQUE_COLUMNS]


def format_rules(strict: bool = False) -> list[Rule]:
    return [Rule("bank_customer", "CCCD_Passport", FORMAT_CHECK, "format", strict)]


def foreign_key_rules() -> list[Rule]:
    return [Rule(t, c, FOREIGN_KEY_CHECK, "fk", (p, k)) for t, c, p, k in C.FOREIGN_KEYS]


def allowed_rules() -> list[Rule]:
    return [Rule(t, c, ALLOWED_VALUES_CHECK, "allowed", vals) for t, c, vals in C.listed_columns()]


def range_rules() -> list[Rule]:
    return [Rule(t, c, RANGE_CHECK, "range", rng) for t, c, rng in C.ranged_columns()]


def primary_key_rules() -> list[Rule]:
    return [Rule(t.stored, t.key, PRIMARY_KEY_CHECK, "pk") for t in C.TABLES]


def width_rules() -> list[Rule]:
    out = []
    for t, c, kind in C.width_columns():
        if kind == "chars":
            out.append(Rule(t, c, WIDTH_CHECK, "width", C.VARCHAR_WIDTH))
        else:
            out.append(Rule(t, c, WIDTH_CHECK, "money"))
    return out


def _q(name: str) -> str:
    return f"`{name}`"


def _sql_str(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def predicate_sql(rule: Rule) -> str:
    """SQL text that is true for a row breaking a row-level rule."""
    c = _q(rule.column)
    if rule.kind == "null":
        return f"{c} IS NULL"
    if rule.kind == "format":
        pattern = X.CCCD_STRICT_PATTERN if rule.arg else X.CCCD_PATTERN
        return f"NOT coalesce(regexp_like({c}, r'{pattern}'), false)"
    if rule.kind == "allowed":
        listed = ", ".join(_sql_str(v) for v in rule.arg)
        return f"{c} IS NOT NULL AND {c} NOT IN ({listed})"
    if rule.kind == "range":
        lo, hi = rule.arg
        return f"{c} IS NOT NULL AND NOT ({c} BETWEEN {int(lo)} AND {int(hi)})"
    if rule.kind == "width":
        return f"{c} IS NOT NULL AND char_length({c}) > {int(rule.arg)}"
    if rule.kind == "money":
        fitted = f"try_cast({c} AS DECIMAL(15,2))"
        return f"{c} IS NOT NULL AND ({fitted} IS NULL OR {fitted} <> {c})"
    raise ValueError(f"not a row-level rule: {rule.kind}")


def row_predicate(rule: Rule) -> Column:
    """True for a row that breaks a row-level rule."""
    return F.expr(predicate_sql(rule))


def _row_rule_counts(df: DataFrame, numbered: Sequence[tuple[int, Rule]]) -> DataFrame:
    """One pass over a table: a conditional count per rule. Columns: Ordinal, Violations."""
    counts = df.selectExpr(*[f"count_if({predicate_sql(r)}) AS r{i}" for i, (_, r) in enumerate(numbered)])
    pairs = ", ".join(f"struct({o} AS Ordinal, CAST(r{i} AS BIGINT) AS Violations)" for i, (o, _) in enumerate(numbered))
    return counts.selectExpr(f"inline(array({pairs}))")


def duplicated_values(df: DataFrame, column: str, collation: str | None) -> DataFrame:
    """Groups of two or more rows sharing a value (NULLs form one group), with their row count."""
    return (df.groupBy(X.collation_key(column, collation).alias("value"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .filter(F.col("rows") > 1))


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Key values held by more than one row, and the NULL key if present, with their row count."""
    return (df.groupBy(F.col(key).alias("key"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .filter(F.col("key").isNull() | (F.col("rows") > 1)))


def orphan_keys(child: DataFrame, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Distinct non-NULL child keys with no parent, with the number of child rows holding each.

    The child is counted per key before the join, so each task sends one partial count per key
    and a hot key never lands whole in one task. The join then meets the parent's distinct keys on
    the same hash partitioning.
    """
    keys = (child.select(F.col(column).alias("key")).filter(F.col("key").isNotNull())
            .groupBy("key").agg(F.count(F.lit(1)).alias("rows")))
    parents = parent.select(F.col(parent_key).alias("key")).filter(F.col("key").isNotNull()).distinct()
    return keys.join(parents, "key", "left_anti")


def _unique_counts(tables: Mapping[str, DataFrame], numbered: Sequence[tuple[int, Rule]]) -> DataFrame:
    """All uniqueness rules in one aggregation: values tagged by rule, counted per (rule, value)."""
    def key(r: Rule) -> str:
        return _q(r.column) if r.arg is None else f"collate({_q(r.column)}, '{r.arg}')"
    values = union_all([tables[r.table].selectExpr(f"{o} AS Ordinal", f"{key(r)} AS value") for o, r in numbered])
    return (values.groupBy("Ordinal", "value").agg(F.count(F.lit(1)).alias("rows"))
            .filter("rows > 1")
            .groupBy("Ordinal").agg(F.expr("CAST(count(1) AS BIGINT)").alias("Violations")))


def _primary_key_counts(tables: Mapping[str, DataFrame], numbered: Sequence[tuple[int, Rule]]) -> DataFrame:
    """All primary-key rules in one aggregation over keys tagged by rule."""
    keys = union_all([tables[r.table].selectExpr(f"{o} AS Ordinal", f"CAST({_q(r.column)} AS BIGINT) AS key")
                          for o, r in numbered])
    return (keys.groupBy("Ordinal", "key").agg(F.count(F.lit(1)).alias("rows"))
            .filter("key IS NULL OR rows > 1")
            .groupBy("Ordinal").agg(F.expr("CAST(sum(rows) AS BIGINT)").alias("Violations")))


def _foreign_key_counts(tables: Mapping[str, DataFrame], numbered: Sequence[tuple[int, Rule]]) -> DataFrame:
    """All foreign-key rules in one anti join.

    Child keys are tagged with their rule and parent and counted per key; parent keys are tagged
    with their table and made distinct. One join on (parent, key) then finds every dangling key.
    """
    parent_ids: dict[tuple[str, str], int] = {}
    for _, r in numbered:
        parent_ids.setdefault(r.arg, len(parent_ids))
    children = union_all([
        tables[r.table].selectExpr(f"{o} AS Ordinal", f"{parent_ids[r.arg]} AS parent",
                                   f"CAST({_q(r.column)} AS BIGINT) AS key").filter("key IS NOT NULL")
        for o, r in numbered])
    parents = union_all([
        tables[t].selectExpr(f"{i} AS parent", f"CAST({_q(k)} AS BIGINT) AS key").filter("key IS NOT NULL")
        for (t, k), i in parent_ids.items()]).distinct()
    counted = children.groupBy("Ordinal", "parent", "key").agg(F.count(F.lit(1)).alias("rows"))
    return (counted.join(parents, ["parent", "key"], "left_anti")
            .groupBy("Ordinal").agg(F.expr("CAST(sum(rows) AS BIGINT)").alias("Violations")))


def _labels_sql(numbered: Sequence[tuple[int, Rule]]) -> str:
    """A map from rule number to its (Table, Column, Check) labels, as SQL text."""
    entries = ", ".join(
        f"{o}, named_struct('Table', '{C.BY_STORED[r.table].source}', 'Column', '{r.column}', 'Check', '{r.check}')"
        for o, r in numbered)
    return f"map({entries})"


def labelled(counts: DataFrame, numbered: Sequence[tuple[int, Rule]]) -> DataFrame:
    """Add Table, Column and Check to the counts of numbered rules."""
    return (counts.selectExpr("Ordinal", f"element_at({_labels_sql(numbered)}, Ordinal) AS l", "Violations")
            .selectExpr("Ordinal", "l.Table AS Table", "l.Column AS Column", "l.Check AS Check", "Violations"))


def count_violations(tables: Mapping[str, DataFrame], rules: Sequence[Rule], first: int = 1) -> DataFrame:
    """Violation counts for the rules, numbered from `first` in the given order.

    Columns: Ordinal int, Table, Column, Check, Violations long; one row per rule, in one partition
    (the result is as small as the rule list). Row-level rules on one table share one scan; all
    uniqueness rules share one aggregation, all primary-key rules another, and all foreign-key rules
    one anti join, so the plan's size does not grow with the number of rules.
    """
    numbered = list(enumerate(rules, start=first))
    spark = next(iter(tables.values())).sparkSession
    parts: list[DataFrame] = []
    by_table: dict[str, list[tuple[int, Rule]]] = {}
    by_kind: dict[str, list[tuple[int, Rule]]] = {}
    for o, r in numbered:
        if r.kind in ROW_KINDS:
            by_table.setdefault(r.table, []).append((o, r))
        else:
            by_kind.setdefault(r.kind, []).append((o, r))
    for table, rs in by_table.items():
        parts.append(_row_rule_counts(tables[table], rs))
    grouped = {"unique": _unique_counts, "pk": _primary_key_counts, "fk": _foreign_key_counts}
    for kind, rs in by_kind.items():
        if kind not in grouped:
            raise ValueError(f"unknown rule kind {kind}")
        parts.append(grouped[kind](tables, rs))
    if by_kind:
        # Grouped rules with nothing to report produce no row; a zero row per rule fills them in.
        parts.append(spark.createDataFrame([(o, 0) for rs in by_kind.values() for o, _ in rs],
                                           "Ordinal int, Violations bigint"))
    # Every part holds at most one row per rule, so the rest runs in one partition: grouping an
    # already single partition needs no further shuffle.
    counts = union_all([p.selectExpr("CAST(Ordinal AS INT) AS Ordinal", "Violations") for p in parts]).coalesce(1)
    if by_kind:
        counts = counts.groupBy("Ordinal").agg(F.expr("CAST(sum(Violations) AS BIGINT)").alias("Violations"))
    return labelled(counts, numbered)


def details(check: Column, n: Column) -> Column:
    """The report's Details text for a check and its count."""
    ns = n.cast("string")
    return (F.when(check == NULL_CHECK, F.concat(ns, F.lit(" null values found")))
            .when(check == UNIQUENESS_CHECK,
                  F.when(n > 0, F.concat(ns, F.lit(" duplicate values found"))).otherwise(F.lit("No duplicates")))
            .when(check == FORMAT_CHECK,
                  F.when(n > 0, F.concat(ns, F.lit(" invalid CCCD formats found"))).otherwise(F.lit("All CCCDs valid")))
            .when(check == FOREIGN_KEY_CHECK, F.concat(ns, F.lit(" invalid foreign keys found")))
            .when(check == ALLOWED_VALUES_CHECK, F.concat(ns, F.lit(" values outside the allowed list")))
            .when(check == RANGE_CHECK, F.concat(ns, F.lit(" values outside the allowed range")))
            .when(check == PRIMARY_KEY_CHECK, F.concat(ns, F.lit(" rows with a missing or repeated key")))
            .when(check == WIDTH_CHECK, F.concat(ns, F.lit(" values too wide for the column")))
            .otherwise(F.concat(ns, F.lit(" violations"))))


def status(n: Column) -> Column:
    return F.when(n > 0, F.lit("FAIL")).otherwise(F.lit("PASS"))


def as_report(counts: DataFrame, with_details: bool = True, with_ordinal: bool = True) -> DataFrame:
    """Add Status and Details to violation counts and order the rows by rule number."""
    n = F.col("Violations")
    cols = [F.col("Ordinal")] if with_ordinal else []
    cols += [F.col("Table"), F.col("Column"), F.col("Check"), status(n).alias("Status")]
    if with_details:
        cols.append(details(F.col("Check"), n).alias("Details"))
    cols.append(n)
    return counts.coalesce(1).sortWithinPartitions("Ordinal").select(*cols)


def null_check(tables: Mapping[str, DataFrame], columns: Sequence[tuple[str, str]] | None = None) -> DataFrame:
    """NULL count for every required column (the excluded key names aside)."""
    return as_report(count_violations(tables, null_rules(columns)), with_ordinal=False)


def uniqueness_check(tables: Mapping[str, DataFrame], collation: str | None = X.UNIQUE_COLLATION) -> DataFrame:
    """Number of values held by two or more rows in each declared unique column."""
    return as_report(count_violations(tables, uniqueness_rules(collation)), with_ordinal=False)


def format_check(tables: Mapping[str, DataFrame], strict: bool = False) -> DataFrame:
    """Customers whose citizen ID is not twelve digits (NULL counts as invalid)."""
    return as_report(count_violations(tables, format_rules(strict)), with_ordinal=False)


def foreign_key_check(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Child rows whose non-NULL key names no parent, for each declared reference."""
    return as_report(count_violations(tables, foreign_key_rules()), with_ordinal=False)


def allowed_values_check(tables: Mapping[str, DataFrame]) -> DataFrame:
    return as_report(count_violations(tables, allowed_rules()), with_details=False, with_ordinal=False)


def range_check(tables: Mapping[str, DataFrame]) -> DataFrame:
    return as_report(count_violations(tables, range_rules()), with_details=False, with_ordinal=False)


def primary_key_check(tables: Mapping[str, DataFrame]) -> DataFrame:
    return as_report(count_violations(tables, primary_key_rules()), with_details=False, with_ordinal=False)


def width_check(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Strings over 255 code points, and money values not fitting decimal(15,2).

    Give it the tables as stored: once conformed to the declared types, a misfit amount is NULL.
    """
    return as_report(count_violations(tables, width_rules()), with_details=False, with_ordinal=False)
