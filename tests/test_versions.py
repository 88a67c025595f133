"""Changes between table versions, and the report that follows them, against comparing and judging all rows."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from payaudit import contract as C
from payaudit import jobs
from payaudit.operators import versions as V
from payaudit.plans import maintained
from payaudit.plans.maintained import MaintainedReport
from payaudit.plans.reports import quality_report
from payaudit.sources.tables import load_tables
from tests.compare import spark_rows

# Rows made up for the test: key, a text and two optional references.
COLUMNS = "id long, name string, card long, device long"


def _changes(spark, before, after, **kwargs):
    rows = V.row_changes(spark.createDataFrame(before, COLUMNS), spark.createDataFrame(after, COLUMNS), "id", **kwargs).collect()
    assert len({tuple(r)[:-1] for r in rows}) == len(rows)
    return {tuple(r)[:-1]: r.Change for r in rows}


def _plain(before, after):
    counts = Counter(after)
    counts.subtract(before)
    return {row: n for row, n in counts.items() if n}


@pytest.mark.parametrize("range_keys", [1, 7, 1000])
def test_changes_equal_plain_difference(spark, range_keys):
    before = [(i, f"n{i}", i % 3 or None, None) for i in range(100)] + [(None, "x", None, None)] * 3 + [(5, "copy", None, None)] * 2
    after = [(i, f"n{i}" if i % 30 else "new", i % 3 or None, None) for i in range(3, 110)] + [(None, "x", None, None), (5, "copy", None, None), (-4, None, None, None)]
    assert _changes(spark, before, after, range_keys=range_keys) == _plain(before, after)


def test_value_moved_to_an_empty_column_is_a_change(spark):
    before, after = [(1, "a", 8, None), (2, "b", None, 9)], [(1, "a", None, 8), (2, "b", None, 9)]
    assert _changes(spark, before, after) == {before[0]: -1, after[0]: 1}


def test_rows_that_swap_values_are_changes(spark):
    before, after = [(1, "a", 1, None), (2, "b", 2, None)], [(1, "b", 1, None), (2, "a", 2, None)]
    assert _changes(spark, before, after) == _plain(before, after)


def test_equal_and_empty_versions(spark):
    rows = [(1, "a", None, None), (1, "a", None, None), (None, None, None, None)]
    assert _changes(spark, rows, rows[::-1]) == {} and _changes(spark, [], []) == {}
    assert _changes(spark, [], rows) == {rows[0]: 2, rows[2]: 1}


def test_changed_keys(spark):
    merchant = lambda key, name, place="Hue": (key, name, "Food", place, 5)
    before = spark.createDataFrame([merchant(1, "a"), merchant(2, "b"), merchant(3, "c"), merchant(3, "c"), merchant(None, "d"), merchant(5, "f"), merchant(5, "f")], C.MERCHANT.schema)
    after = spark.createDataFrame([merchant(1, "A", None), merchant(3, "c"), merchant(4, "e"), merchant(None, "D"), merchant(5, "F")], C.MERCHANT.schema)
    found = V.changed_keys(V.row_changes(before, after, "MerchantID"), C.MERCHANT).collect()
    assert {tuple(r)[1:4]: r.Columns for r in found} == {
        (1, 1, 1): ["MerchantName", "Location"], (2, 1, 0): None, (3, 1, 0): None, (4, 0, 1): None, (5, 2, 1): ["MerchantName"], (None, 1, 1): ["MerchantName"]}


def test_maintained_report_equals_full_report(spark, sf0001, scratch_dir):
    """Rows arrive in two parts, one of them twice; then some go and some change, parents and NULL keys among them."""
    tables = load_tables(spark, sf0001)
    part = lambda t, n: F.pmod(F.xxhash64(F.lit(n), t.key), F.lit(5))
    states = [{name: rows.limit(0) for name, rows in tables.items()}]
    states.append({t.stored: tables[t.stored].filter(part(t, 1) > 1) for t in C.TABLES})
    states.append({t.stored: tables[t.stored].unionByName(tables[t.stored].filter(part(t, 2) == 0)) for t in C.TABLES})
    last = {}
    for t in C.TABLES:
        kept = states[-1][t.stored].filter(part(t, 3) > 0)
        text = next(c.name for c in t.columns if c.allowed or c.name == "MerchantName")
        last[t.stored] = kept.withColumns({text: F.when(part(t, 4) == 0, F.lit("?")).otherwise(F.col(text)),
                                           t.key: F.when(part(t, 5) > 0, F.col(t.key))})
    states.append(last)
    maintained = MaintainedReport(spark, f"{scratch_dir}/report")
    for batch, (old, new) in enumerate(zip(states, states[1:])):
        changes = {t.stored: V.row_changes(old[t.stored], new[t.stored], t.key).checkpoint() for t in C.TABLES}
        for _ in range(1 + (batch == 1)):  # a repeated batch changes nothing
            maintained.apply(changes, batch)
        found = maintained.report()
        assert found.columns == quality_report(new, extended=True).columns
        assert spark_rows(found) == spark_rows(quality_report(new, extended=True))
    maintained.apply({}, batch=9)
    assert spark_rows(maintained.report()) == spark_rows(found)


def test_jobs_follow_the_repair(spark, sf0001, scratch_dir):
    changed = jobs.repair_tables(spark, sf0001, f"{scratch_dir}/repaired").select("Table", "Key", "Column").distinct()
    found = jobs.compare_table_versions(spark, sf0001, f"{scratch_dir}/repaired")
    assert spark_rows(found.select("Table", "Key", F.explode("Columns"))) == spark_rows(changed)
    report = jobs.maintain_quality_report(spark, sf0001, f"{scratch_dir}/repaired")
    assert spark_rows(report) == spark_rows(quality_report(load_tables(spark, f"{scratch_dir}/repaired"), extended=True))


def test_few_changed_ranges_leave_the_rows_in_place(spark):
    # Planned as tables of any size, joins would shuffle both versions.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        before = spark.range(5000).selectExpr("id", "id % 7 AS value")
        changes = V.row_changes(before, before.selectExpr("id", "IF(id = 4000, 9, value) AS value"), "id")
        assert "SortMergeJoin" not in changes._jdf.queryExecution().executedPlan().toString()
        assert sorted(map(tuple, changes.collect())) == [(4000, 3, -1), (4000, 9, 1)]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_only_texts_are_summed_by_their_collation(spark):
    """Counts made up for the test."""
    rows = [(1, "pk", False, 7, "", 1, 0, 0), (1, "pk", False, 7, "", 2, 0, 0), (2, "unique", False, 0, "Hue", 1, 0, 0), (2, "unique", False, 0, "huế", 1, 0, 0)]
    sums = maintained._summed(spark.createDataFrame(rows, maintained._COUNTS), "held")
    assert sorted((r.Ordinal, r.number, r.held) for r in sums.collect()) == [(1, 7, 3), (2, 0, 2)]
    plan = sums._jdf.queryExecution().sparkPlan().toString()
    assert "HashAggregate(keys=[Ordinal" in plan  # texts are sorted, keys must not be
