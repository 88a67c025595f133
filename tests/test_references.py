"""Found references against a comparison of all columns with all keys."""

from __future__ import annotations

from payaudit import contract as C
from payaudit.operators.references import discover_foreign_keys
from payaudit.sources.tables import load_tables


def test_declared_references_are_found_as_in_a_full_comparison(spark, sf001):
    tables = load_tables(spark, sf001)
    rows = {t.stored: tables[t.stored].collect() for t in C.TABLES}
    keys = {(t.source, t.key): {r[t.key] for r in rows[t.stored]} for t in C.TABLES}
    want = {}
    for t in C.TABLES:
        for c in t.columns:
            values = {r[c.name] for r in rows[t.stored]} - {None}
            if c.dtype.typeName() == "long" and c.name != t.key:
                fits = [(-len(values & held) / len(values | held), parent, len(values & held)) for parent, held in keys.items() if len(values & held) >= 0.9 * len(values)]
                overlap, parent, matched = min(fits)
                want[t.source, c.name] = (*parent, len(values), matched, -overlap)
    found = discover_foreign_keys(tables).collect()
    assert {(r.Table, r.Column): tuple(r[2:7]) for r in found} == want
    assert {r.Declared for r in found} == {True} and len(found) == 15, [r for r in found if not r.Declared]


def test_column_of_unknown_values_refers_to_nothing(spark, sf0001):
    tables = load_tables(spark, sf0001, ["bank_customer", "bank_account"])
    tables["bank_account"] = tables["bank_account"].selectExpr("* EXCEPT (CustomerID)", "-AccountID AS CustomerID")
    assert discover_foreign_keys(tables).isEmpty()
    assert discover_foreign_keys({n: df.limit(0) for n, df in tables.items()}).isEmpty()
