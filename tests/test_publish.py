"""The published tables break no rule and are the largest such part."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from payaudit import jobs
from payaudit.contract import TABLES
from payaudit.functions import exprs as X
from payaudit.plans import publish as PB


def _row(table, key: int) -> dict:
    """A made-up sound row without references."""
    row = {}
    for c in table.columns:
        if c.allowed:
            value = c.allowed[0]
        elif isinstance(c.dtype, T.StringType):
            value = f"{key:012d}"
        else:
            value = {T.DateType: dt.date(2024, 1, 1), T.TimestampNTZType: dt.datetime(2024, 1, 1),
                     T.DecimalType: Decimal("1.00")}.get(type(c.dtype), 1)
        row[c.name] = value
    return row | {fk.column: None for fk in table.foreign_keys} | {table.key: key}


def _made_up_tables(seed: int, size: int = 60) -> tuple[dict, set]:
    """Rows per table and key, and the (table, key) pairs made unsound."""
    draw = random.Random(seed)
    tables = {t.stored: {k: _row(t, k) for k in range(1, size + 1)} for t in TABLES}
    unsound = set()
    for t in TABLES:
        for key, row in tables[t.stored].items():
            for fk in t.foreign_keys:
                if t.column(fk.column).required or draw.random() < 0.7:
                    row[fk.column] = draw.randint(1, size + (draw.random() < 0.02))
            if draw.random() < 0.03:
                column = draw.choice([c.name for c in t.columns if c.required and c.name != t.key])
                row[column] = None
                unsound.add((t.stored, key))
    return tables, unsound


def _removed_by_hand(tables: dict, unsound: set) -> set:
    gone = set(unsound)
    while True:
        more = {(t.stored, k) for t in TABLES for k, row in tables[t.stored].items() for fk in t.foreign_keys
                if row[fk.column] is not None
                and (row[fk.column] not in tables[fk.parent] or (fk.parent, row[fk.column]) in gone)} - gone
        if not more:
            return gone
        gone |= more


def _publish(spark, folder: str, tables: dict):
    for t in TABLES:
        rows = [tuple(row[c] for c in t.names) for row in tables[t.stored].values()]
        spark.createDataFrame(rows + rows[:3], t.schema).coalesce(1).write.parquet(f"{folder}/in/{t.stored}.parquet")
    source = {t.source: t.stored for t in TABLES}
    removed = jobs.publish_consistent_tables(spark, f"{folder}/in", f"{folder}/out").collect()
    assert len({(r.Table, r.Key) for r in removed}) == len(removed)
    return {(source[r.Table], r.Key): r.Unsound for r in removed}


def test_largest_consistent_part(spark, scratch_dir):
    tables, unsound = _made_up_tables(seed=5)
    # A shared unique value removes the later key only, also where case and accents differ.
    tables["bank_customer"][7]["Email"], tables["bank_customer"][9]["Email"] = "an@x", "ÁN@x"
    unsound.add(("bank_customer", 9))
    removed = _publish(spark, scratch_dir, tables)
    expected = _removed_by_hand(tables, unsound)
    assert removed == {k: k in unsound for k in expected}
    for t in TABLES:
        kept = spark.read.parquet(f"{scratch_dir}/out/{t.stored}.parquet").collect()
        assert {r[t.key]: r.asDict() for r in kept} == {
            k: row for k, row in tables[t.stored].items() if (t.stored, k) not in expected}
        assert len({r[t.key] for r in kept}) == len(kept)


def test_long_chain_and_cycle_of_payments_and_logs(spark, scratch_dir):
    tables = {t.stored: {k: _row(t, k) for k in range(1, 41)} for t in TABLES}
    for t in TABLES:
        for row in tables[t.stored].values():
            row.update({fk.column: 1 for fk in t.foreign_keys if t.column(fk.column).required})
    for k in range(1, 41):
        tables["payment"][k]["AuthLogID"] = k
        tables["auth_log"][k]["TransactionID"] = k + 1 if k not in (20, 40) else {20: 1, 40: 99}[k]
    removed = _publish(spark, scratch_dir, tables)
    assert removed == {(name, k): False for name in ("payment", "auth_log") for k in range(21, 41)}
    report = jobs.quality_report_extended(spark, f"{scratch_dir}/out").collect()
    assert [r for r in report if r.Status == "FAIL"] == []


def test_printable_ascii_characters_are_equal_if_their_lower_case_is(spark):
    one = spark.range(32, 127).select(F.char("id").alias("a"))
    pairs = one.crossJoin(one.toDF("b"))
    assert pairs.filter((X.collation_key("a") == X.collation_key("b")) != (F.lower("a") == F.lower("b"))).count() == 0


def test_later_holders_among_all_kinds_of_text(spark):
    texts = ["an@x", "AN@x", "ÁN@x", "bo@x", "bó@x", "c\u0001", "C", "d", None, None]  # made up
    rows = spark.createDataFrame(list(enumerate(texts)), "CustomerID long, Email string")
    assert sorted({r.key for r in PB._later_holders(rows, "CustomerID", "Email").collect()}) == [1, 2, 4, 6]


def test_ascii_texts_are_not_grouped_by_their_collation(spark):
    rows = spark.range(10).selectExpr("id AS CustomerID", "concat('made-up-', id % 9) AS Email")
    later = PB._later_holders(rows, "CustomerID", "Email")
    assert "collate" not in later._jdf.queryExecution().optimizedPlan().toString().lower()
    assert [r.key for r in later.collect()] == [9]
