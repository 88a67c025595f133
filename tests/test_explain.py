"""Explanations of failing rules against a search over all sets of conditions."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from payaudit import contract as C
from payaudit.functions import exprs as X
from payaudit.operators import checks as Q
from payaudit.plans.explain import explain_failed_checks, with_failures
from payaudit.plans.reports import source_rules
from payaudit.sources.tables import load_tables


def _failing(rule, rows, tables):
    values = [r[rule.column] for r in rows]
    if rule.kind == "null":
        return [v is None for v in values]
    if rule.kind == "fk":
        parents = {r[rule.arg[1]] for r in tables[rule.arg[0]]}
        return [v is not None and v not in parents for v in values]
    return None


def _plain(tables: dict[str, list]) -> dict[tuple, tuple]:
    """Every explanation of the null and reference rules, by counting each set of conditions in turn."""
    found = {}
    for rule in (r for r in source_rules() if r.kind in ("null", "fk")):
        table, rows = C.BY_STORED[rule.table], tables[rule.table]
        fails = _failing(rule, rows, tables)
        total = sum(fails)
        if not total:
            continue
        items = []
        for r in rows:
            own = []
            for c in table.columns:
                if c.name not in (table.key, rule.column):
                    v = r[c.name]
                    text = v.date().isoformat() if hasattr(v, "hour") else str(v)
                    own.append(f"{c.name} is NULL" if v is None else f"{c.name}={text}")
            items.append(sorted(own))
        single = Counter(i for own, f in zip(items, fails) if f for i in own)
        often = {i for i, n in single.items() if n >= 5 and 10 * n >= total}
        failing, every = Counter(), Counter()
        for own, f in zip(items, fails):
            kept = [i for i in own if i in often]
            for size in (1, 2, 3):
                for s in combinations(kept, size):
                    every[s] += 1
                    failing[s] += f
        good = [s for s, n in failing.items() if n >= 5 and 10 * n >= total and n * len(rows) >= 2 * total * every[s]]
        for s in good:
            if not any(len(o) < len(s) and set(o) <= set(s) for o in good):
                found[table.source, rule.column, rule.check, s] = failing[s], every[s]
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_explanations_match_a_full_search(spark, data_dir, folder):
    if not os.path.isdir(f"{data_dir}/{folder}"):
        pytest.skip(f"no {folder} tables")
    tables = load_tables(spark, f"{data_dir}/{folder}")
    want = _plain({name: df.collect() for name, df in tables.items()})
    got = {(r.Table, r.Column, r.Check, tuple(r.Conditions)): (r.Failing, r.Rows) for r in explain_failed_checks(tables).collect()}
    assert {k: v for k, v in got.items() if k[2] in (Q.NULL_CHECK, Q.FOREIGN_KEY_CHECK)} == want
    assert want


def test_planted_cause_of_shared_values_comes_out(spark):
    # All rows are made up: accounts opened on one day reuse numbers or have none.
    rows = [(i, i, "Checking", f"{i:016d}", 1, "2025-01-01", "Active") for i in range(200)]
    rows += [(300 + i, i, "Savings", (None, "Ab", "áB")[i % 3], 1, "2025-02-02", "Active") for i in range(30)]
    table = spark.createDataFrame(rows, ", ".join(f"`{n}` {t}" for n, t in zip(C.ACCOUNT.names, "long long string string int string string".split())))
    table = table.select(*[table[c.name].cast(c.dtype) for c in C.ACCOUNT.columns])
    found = explain_failed_checks({"bank_account": table}, [Q.Rule("bank_account", "AccountNumber", Q.UNIQUENESS_CHECK, "unique", X.UNIQUE_COLLATION)])
    assert {(tuple(r.Conditions), r.Failing, r.Rows) for r in found.collect()} == {(("AccountType=Savings",), 30, 30), (("OpenDate=2025-02-02",), 30, 30)}


def test_rows_are_not_moved_to_find_those_that_fail(spark):
    # Planned as tables of any size, all joins would shuffle both sides.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        cards = spark.range(1000).selectExpr("id AS CardID", "id AS AccountID", "CAST(id AS string) AS CardNumber", "'Debit' AS CardType", "'123' AS CVV",
                                             "date'2030-01-01' AS ExpiryDate", "'Active' AS Status")
        rules = [Q.Rule("card", "AccountID", Q.FOREIGN_KEY_CHECK, "fk", ("bank_account", "AccountID")),
                 Q.Rule("card", "CardNumber", Q.UNIQUENESS_CHECK, "unique", X.UNIQUE_COLLATION)]
        marked = with_failures({"card": cards, "bank_account": spark.range(990).toDF("AccountID")}, C.CARD, list(enumerate(rules)))
        plan = marked._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        assert marked.filter("size(fails) > 0").count() == 10
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
