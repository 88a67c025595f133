"""Column profiles and approximate screens.

Exact profiles scan each table once for counts, NULLs, minimum and maximum; exact distinct counts
stack every column's values into one (column, value) aggregation per table, which partial-aggregates
on the map side instead of expanding each row once per distinct count. The approximate versions
use HyperLogLog++ sketches and percentile summaries in a single pass.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payaudit import contract as C
from payaudit.functions import exprs as X
from payaudit.operators import audit as A
from payaudit.operators.joins import union_all

# Relative standard deviation of the distinct-count sketches: 2% keeps the estimate within 5% of
# the exact count with about 99% confidence.
SKETCH_RSD = 0.02
# Buckets (log2) of the DataSketches HLL sketches: 2**12 buckets give about 1.6% standard error.
HLL_LG_K = 12
# Rank accuracy of the percentile summaries: ranks within 1/10000 of N.
PERCENTILE_ACCURACY = 10000


def _q(name: str) -> str:
    return f"`{name}`"


def _profile_stats(df: DataFrame, table: C.Table) -> DataFrame:
    """Rows, NULLs, minimum and maximum per column in one pass."""
    aggs = ["count(1) AS rows"]
    for i, c in enumerate(df.columns):
        aggs += [f"count_if({_q(c)} IS NULL) AS n{i}", f"CAST(min({_q(c)}) AS STRING) AS lo{i}",
                 f"CAST(max({_q(c)}) AS STRING) AS hi{i}"]
    rows = ", ".join(f"struct('{table.stored}' AS Table, '{c}' AS Column, {i} AS pos, rows AS Rows, "
                     f"CAST(n{i} AS BIGINT) AS Nulls, lo{i} AS MinValue, hi{i} AS MaxValue)"
                     for i, c in enumerate(df.columns))
    return df.selectExpr(*aggs).selectExpr(f"inline(array({rows}))")


def _distinct_counts(df: DataFrame, table: C.Table) -> DataFrame:
    """Exact distinct non-NULL values per column: (column, value) pairs made distinct, then counted.

    Values are compared in their text form, which is one-to-one for the declared types (integers,
    two-place decimals, dates, timestamps and strings under exact comparison).
    """
    pairs = ", ".join(f"struct({i} AS pos, CAST({_q(c)} AS STRING) AS v)" for i, c in enumerate(df.columns))
    stacked = df.selectExpr(f"inline(array({pairs}))").filter("v IS NOT NULL")
    return (stacked.distinct().groupBy("pos").agg(F.count(F.lit(1)).alias("Distinct"))
            .selectExpr(f"'{table.stored}' AS Table", "pos", "Distinct"))


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and column: Rows, Nulls, Distinct, MinValue, MaxValue (as text)."""
    present = [t for t in C.TABLES if t.stored in tables]
    stats = union_all([_profile_stats(tables[t.stored], t) for t in present])
    distinct = union_all([_distinct_counts(tables[t.stored], t) for t in present])
    order = " ".join(f"WHEN '{t.stored}' THEN {i}" for i, t in enumerate(C.TABLES))
    # One row per column: sorting the result inside one partition needs no range shuffle.
    return (stats.join(distinct, ["Table", "pos"], "left").coalesce(1)
            .sortWithinPartitions(F.expr(f"CASE Table {order} END"), "pos")
            .selectExpr("Table", "Column", "Rows", "Nulls", "CAST(coalesce(Distinct, 0) AS BIGINT) AS Distinct",
                        "MinValue", "MaxValue"))


def _sketchable(df: DataFrame, c: str) -> F.Column:
    """The column in a type the HLL sketch takes: integers and strings as they are, others as text."""
    kind = df.schema[c].dataType.typeName()
    return F.col(c) if kind in ("long", "integer", "string") else F.col(c).cast("string")


def approx_column_profile(tables: Mapping[str, DataFrame], lg_k: int = HLL_LG_K) -> DataFrame:
    """Per table and column in one pass: exact Rows and Nulls, sketched ApproxDistinct.

    Each column keeps one compact HLL sketch (2**lg_k buckets) as its aggregation buffer, so a
    wide table stays one cheap aggregate; partial sketches merge on the way to the final row.
    """
    parts = []
    for t in C.TABLES:
        if t.stored not in tables:
            continue
        df = tables[t.stored]
        kinds = {f.name: f.dataType.typeName() for f in df.schema.fields}
        aggs = ["count(1) AS rows"]
        for i, c in enumerate(df.columns):
            # The sketch skips empty strings, so texts go in with a leading mark.
            value = _q(c) if kinds[c] in ("long", "integer") else f"concat('=', CAST({_q(c)} AS STRING))"
            aggs += [f"count_if({_q(c)} IS NULL) AS n{i}",
                     f"hll_sketch_estimate(hll_sketch_agg({value}, {int(lg_k)})) AS d{i}"]
        rows = ", ".join(f"struct('{t.stored}' AS Table, '{c}' AS Column, rows AS Rows, CAST(n{i} AS BIGINT) AS Nulls, "
                         f"CAST(coalesce(d{i}, 0) AS DOUBLE) AS ApproxDistinct)" for i, c in enumerate(df.columns))
        parts.append(df.selectExpr(*aggs).selectExpr(f"inline(array({rows}))"))
    return union_all(parts)


def approx_uniqueness_estimate(tables: Mapping[str, DataFrame], rsd: float = SKETCH_RSD,
                               collation: str | None = X.UNIQUE_COLLATION) -> DataFrame:
    """For the unique columns: exact non-NULL rows and sketched distinct values under the collation."""
    parts = []
    for table, column in C.UNIQUE_COLUMNS:
        t = C.BY_STORED[table]
        parts.append(tables[table].agg(
            F.count(column).alias("NonNullRows"),
            F.approx_count_distinct(X.collation_key(column, collation), rsd).cast("double").alias("ApproxDistinct"))
            .select(F.lit(t.source).alias("Table"), F.lit(column).alias("Column"), "NonNullRows", "ApproxDistinct"))
    return union_all(parts)


def approx_amount_quantiles(payment: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile amount per stored payment type (NULL type is its own group)."""
    q = F.percentile_approx("Amount", [0.5, 0.9, 0.99], accuracy)
    return (payment.filter(F.col("Amount").isNotNull()).groupBy("TransactionType")
            .agg(F.count(F.lit(1)).alias("Payments"), q.alias("q"))
            .select("TransactionType", "Payments", F.col("q")[0].alias("P50"), F.col("q")[1].alias("P90"),
                    F.col("q")[2].alias("P99")))


def top_merchants(payment: DataFrame, k: int = 20) -> DataFrame:
    """The k merchant keys with the most payments, with their counts.

    Counts are exact: a per-merchant count aggregates on the map side, so it costs about as much
    as a sketch and needs no error bound. Only the top k rows are kept, by a distributed top-k.
    """
    counts = (payment.filter(F.col("MerchantID").isNotNull()).groupBy("MerchantID")
              .agg(F.count(F.lit(1)).cast("double").alias("ApproxPayments")))
    return counts.orderBy(F.col("ApproxPayments").desc(), F.col("MerchantID")).limit(k)


def approx_daily_active_customers(tables: Mapping[str, DataFrame], rsd: float = SKETCH_RSD) -> DataFrame:
    """Per calendar day: payments on known accounts and a sketched count of distinct paying customers."""
    owned = A.payments_with_owner(tables, tables["payment"].select("AccountID", "TransactionDate"))
    return (owned.groupBy(F.to_date("TransactionDate").alias("Day"))
            .agg(F.count(F.lit(1)).alias("Payments"),
                 F.approx_count_distinct("CustomerID", rsd).cast("double").alias("ApproxCustomers")))


def sampled_audit_rates(tables: Mapping[str, DataFrame], fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Share of payments breaking the high-value and device rules, estimated on a row sample.

    Each stored row enters the sample with chance `fraction`, decided by a hash of the seed and the
    whole row, so reruns and repartitioning draw the same sample. A sampled row counts as breaking a
    rule when it yields at least one row of that rule. Columns: Rule, SampledPayments, Rate.
    """
    pay = tables["payment"]
    row_hash = X.draw(seed, "sample", *[F.col(c) for c in pay.columns])
    sample = pay.filter(X.chance(row_hash, fraction)).select("TransactionID", "Amount", "AuthLogID", "DeviceID")
    logs = (tables["auth_log"].filter(F.col("AuthLogID").isNotNull()).groupBy("AuthLogID")
            .agg(F.max(~X.is_strong("AuthType")).alias("weak")))
    devices = (tables["device"].filter(F.col("DeviceID").isNotNull()).groupBy("DeviceID")
               .agg(F.max(F.coalesce(F.col("Status").isin(*C.UNVERIFIED_DEVICE_STATUSES), F.lit(False))).alias("bad")))
    judged = sample.join(logs, "AuthLogID", "left").join(devices, "DeviceID", "left")
    high = F.coalesce(F.col("Amount") > A.money(C.HIGH_VALUE_THRESHOLD), F.lit(False)) & F.coalesce(
        F.col("weak"), F.lit(True))
    bad = F.coalesce(F.col("bad"), F.lit(False))
    totals = judged.agg(F.count(F.lit(1)).alias("n"), F.count_if(high).alias("h"), F.count_if(bad).alias("u"))
    return totals.select(F.inline(F.array(
        F.struct(F.lit("High-Value Transaction Auth").alias("Rule"), F.col("n").alias("SampledPayments"),
                 F.try_divide(F.col("h"), F.col("n")).cast("double").alias("Rate")),
        F.struct(F.lit("Unverified Device Usage").alias("Rule"), F.col("n").alias("SampledPayments"),
                 F.try_divide(F.col("u"), F.col("n")).cast("double").alias("Rate")))))
