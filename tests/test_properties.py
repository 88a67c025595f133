"""Rules against plain-Python versions on random rows (made up here), NULLs and repeats included."""

from __future__ import annotations

import re
import unicodedata
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from payaudit.operators import checks as Q

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

keys = st.lists(st.one_of(st.none(), st.integers(min_value=-3, max_value=12)), max_size=40)
digit_runs = st.text(alphabet="0123456789٠١٢٣٤٥٦٧٨٩０１２３４５６７８９", min_size=11, max_size=13)
cccd = st.one_of(st.none(), digit_runs, digit_runs.map(lambda s: s + "\n"), digit_runs.map(lambda s: s + " "),
                 digit_runs.map(lambda s: s + "\r\n"), st.text(max_size=14))


@SETTINGS
@given(children=keys, parents=keys)
def test_orphan_counts_match_python(spark, children, parents):
    child = spark.createDataFrame([(i, k) for i, k in enumerate(children)], "id long, fk long")
    parent = spark.createDataFrame([(k,) for k in parents], "pk long")
    known = {p for p in parents if p is not None}
    want = sum(1 for c in children if c is not None and c not in known)
    got = Q.orphan_keys(child, "fk", parent, "pk").groupBy().sum("rows").first()[0] or 0
    assert got == want


@SETTINGS
@given(ids=keys)
def test_primary_key_rule_matches_python(spark, ids):
    rows = [(k, "x") for k in ids]
    df = spark.createDataFrame(rows, "k long, v string")
    counts = Counter(ids)
    want = sum(n for k, n in counts.items() if k is None or n > 1)
    got = Q.repeated_keys(df, "k").groupBy().sum("rows").first()[0] or 0
    assert got == want


def _fold(s: str) -> str:
    """Case, accents and width folded away (the test inputs use no other ignorable characters)."""
    decomposed = unicodedata.normalize("NFKD", s)
    return "".join(c for c in decomposed if not unicodedata.combining(c)).casefold()


@SETTINGS
@given(values=st.lists(st.one_of(st.none(), st.sampled_from(
    ["a@x", "A@X", "á@x", "a@x ", "ａ@x", "b@x", "B@x", "b@x\n", "c@y", "Ç@y", "c@y", "d"])), max_size=30))
def test_uniqueness_rule_matches_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "k long, v string")
    got = Q.duplicated_values(df, "v", "UNICODE_CI_AI").count()
    groups = Counter(None if v is None else _fold(v) for v in values)
    want = sum(1 for n in groups.values() if n > 1)
    assert got == want
