"""A quality report that follows changes to the tables without judging all rows again.

Changes are signed rows: `Change` says how often a row was added, or removed if it is negative. A
corrected row is its old form removed and its new form added. For every rule the report keeps how many
rows hold each value or key that matters to it. A batch of changes alters a few of these counts, and
the rule's violations move by what the altered counts mean before and after.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payaudit.functions.exprs import UNIQUE_COLLATION
from payaudit.operators import checks as Q
from payaudit.operators.joins import sent_if_few, union_all
from payaudit.operators.versions import CHANGE
from payaudit.plans.reports import extended_rules, source_rules
from payaudit.sources.sinks import write_batches

# `number` holds keys and `value` texts; `missing` marks a NULL of either. `held` counts the rows with
# that key or text, `parents` the rows that a reference to it finds.
_GROUP = ["Ordinal", "kind", "missing", "number", "value"]
_SUMS = ["held", "parents"]
_COUNTS = "Ordinal int, kind string, missing boolean, number long, value string, held long, parents long, batch long"
_VIOLATIONS = "Ordinal int, Violations long, batch long"

# What a count means for its rule.
_MEANING = """CASE kind WHEN 'unique' THEN IF({held} > 1, 1, 0)
                        WHEN 'pk' THEN IF(missing OR {held} > 1, {held}, 0)
                        WHEN 'fk' THEN IF({parents} > 0, 0, {held})
                        ELSE {held} END"""


def _entry(ordinal: int, kind: str, number: str = "NULL", value: str = "NULL", held: str = "0", parents: str = "0") -> str:
    return (f"struct({ordinal} AS Ordinal, '{kind}' AS kind, {number} IS NULL AND {value} IS NULL AS missing, "
            f"coalesce(CAST({number} AS BIGINT), 0) AS number, coalesce({value}, '') AS value, "
            f"CAST({held} AS BIGINT) AS held, CAST({parents} AS BIGINT) AS parents)")


def _by_kind(rows: DataFrame) -> tuple[tuple[DataFrame, list[str]], ...]:
    """Counts of keys and counts of texts, each with the columns that tell them apart.

    Only texts are compared by their collation, which takes far longer than comparing numbers.
    """
    texts = rows.filter("kind = 'unique'").withColumn("value", F.collate("value", UNIQUE_COLLATION))
    return (rows.filter("kind <> 'unique'"), [c for c in _GROUP if c != "value"]), (texts, _GROUP)


def _summed(rows: DataFrame, *sums: str) -> DataFrame:
    """The sums of each key or text."""
    return union_all([part.groupBy(group).agg(*[F.sum(c).alias(c) for c in sums])
                      .withColumn("value", F.collate("value", "UTF8_BINARY") if "value" in group else F.lit("")).select(*_GROUP, *sums)
                      for part, group in _by_kind(rows)])


def _held_too(earlier: DataFrame, new: DataFrame) -> DataFrame:
    """The earlier counts of keys and texts that `new` counts too."""
    parts = [old.join(sent_if_few(now.select(group)), group, "left_semi") for (old, group), (now, _) in zip(_by_kind(earlier), _by_kind(new))]
    return union_all([part.withColumn("value", F.collate("value", "UTF8_BINARY")) for part in parts]).select(*_GROUP, *_SUMS)


class MaintainedReport:
    """The quality report of tables known only by their changes, kept in the folder `path`.

    Batches are numbered and applied in rising order. A batch that failed or was applied before can be
    applied again, as long as no later one was: it replaces what it wrote.
    """

    def __init__(self, spark: SparkSession, path: str, rules: Sequence[Q.Rule] | None = None):
        self.spark, self.path = spark, path.rstrip("/")
        self.rules = list(enumerate(rules or source_rules() + extended_rules(), start=1))
        if any(r.kind == "unique" and r.arg != UNIQUE_COLLATION for _, r in self.rules):
            raise ValueError(f"values are compared by {UNIQUE_COLLATION} only")

    def _counts(self, changes: Mapping[str, DataFrame]) -> list[DataFrame]:
        """Signed counts of each table's changes. One pass per table serves its row rules, another its keys and texts."""
        parts = []
        for table, rows in changes.items():
            own = [(o, r) for o, r in self.rules if r.table == table and r.kind in Q.ROW_KINDS]
            if own:
                sums = rows.selectExpr(*[f"sum(IF({Q.predicate_sql(r)}, {CHANGE}, 0)) AS r{o}" for o, r in own])
                parts.append(sums.selectExpr(f"inline(array({', '.join(_entry(o, 'row', held=f'coalesce(r{o}, 0)') for o, _ in own)}))"))
            entries = []
            for o, r in self.rules:
                if r.kind == "fk" and r.arg[0] == table:
                    entries.append(_entry(o, "fk", number=f"`{r.arg[1]}`", parents=CHANGE))
                if r.table == table and r.kind == "unique":
                    entries.append(_entry(o, "unique", value=f"`{r.column}`", held=CHANGE))
                elif r.table == table and r.kind in ("pk", "fk"):
                    entries.append(_entry(o, r.kind, number=f"`{r.column}`", held=CHANGE))
            if entries:
                parts.append(rows.selectExpr(f"inline(array({', '.join(entries)}))").filter("NOT (kind = 'fk' AND missing)"))
        return parts

    def _log(self) -> DataFrame:
        return self.spark.read.schema(_COUNTS).parquet(f"{self.path}/counts")

    def apply(self, changes: Mapping[str, DataFrame], batch: int) -> None:
        """Take in one batch: for each changed table, its columns and `Change`. Tables without changes may be left out."""
        parts = self._counts(changes)
        if not parts:
            return
        counts = _summed(union_all(parts), *_SUMS).filter("held <> 0 OR parents <> 0")
        write_batches(counts.withColumn("batch", F.lit(batch).cast("long")), f"{self.path}/counts", "batch")

        new = self._log().filter(F.col("batch") == batch).drop("batch").withColumns({f"old_{c}": F.lit(0).cast("long") for c in _SUMS})
        earlier = self._log().filter(F.col("batch") < batch).drop("batch")
        if earlier.isEmpty():
            totals = new
        else:
            known = _held_too(earlier, new).withColumns({f"old_{c}": F.col(c) for c in _SUMS})
            totals = _summed(known.unionByName(new), *_SUMS, *[f"old_{c}" for c in _SUMS])
        moved = f"{_MEANING.format(held='held', parents='parents')} - {_MEANING.format(held='old_held', parents='old_parents')}"
        violations = totals.groupBy("Ordinal").agg(F.sum(F.expr(moved)).cast("long").alias("Violations"))
        write_batches(violations.withColumn("batch", F.lit(batch).cast("long")), f"{self.path}/violations", "batch")

    def report(self) -> DataFrame:
        """The report as it stands after the last batch, with the columns of `quality_report`. Reads a few rows a batch."""
        moved = self.spark.read.schema(_VIOLATIONS).parquet(f"{self.path}/violations").select("Ordinal", "Violations")
        none = self.spark.createDataFrame([(o, 0) for o, _ in self.rules], "Ordinal int, Violations long")
        totals = moved.unionByName(none).groupBy("Ordinal").agg(F.sum("Violations").alias("Violations"))
        return Q.as_report(Q.labelled(totals, self.rules))
