"""What each step from raw documents to packed sequences does with odd documents. All texts are made up for the tests."""

from __future__ import annotations

import os
import random

import pytest

from payaudit.llm.line_dedup import deduplicate_lines
from payaudit.llm.mixing import mix_documents
from payaudit.llm.near_duplicates import near_duplicates
from payaudit.llm.packing import pack_documents
from payaudit.llm.quality import keep_good_documents

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, component string, part int"


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(2)
    words = [a + b + c for a in "bdfgk" for b in "aeiou" for c in "lmnrst"]
    text = lambda n: "\n".join(" ".join(rng.choice(words) for _ in range(12)) for _ in range(n // 12))
    texts = {1: None, 2: "", 3: "too short", 4: text(120), 5: text(60_000), 6: "again " * 300, **{i: text(240) for i in range(10, 40)}}
    texts |= {50: texts[10], 51: texts[10], 52: texts[11] + " more", 53: texts[12] + "\n" + texts[13].split("\n")[0]}
    rows = [(i, t, None if i == 11 else "en", None if i % 7 == 0 else f"s{i % 2}", len(t or ""), "c", 1) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).checkpoint()


def _texts(df):
    return {r.doc_id: r.text for r in df.collect()}


def test_steps_keep_clean_documents_and_their_columns(spark, docs):
    given = _texts(docs)
    good = keep_good_documents(docs)
    assert good.columns == docs.columns and _texts(good) == {i: t for i, t in given.items() if i not in (1, 2, 3, 6)}

    lines = deduplicate_lines(good)
    left = _texts(lines)
    assert lines.columns == docs.columns and set(left) == set(_texts(good))
    assert left[50] == left[51] == "" and left[10] == given[10] and left[53] == ""
    assert left[5] == given[5]

    groups = {r.doc_id: (r.component_id, r.kept) for r in near_duplicates(good).collect()}
    assert {i for i, (_, kept) in groups.items() if not kept} == {50, 51, 52, 53}
    assert [groups[i][0] for i in (50, 51, 52, 53)] == [10, 10, 11, 12]

    mixed = mix_documents(lines, block=32)
    assert mixed.columns == docs.columns
    for r in mixed.collect():
        assert r.text and set(r.text.split()) <= set(left[r.doc_id].split())


def test_steps_take_empty_tables_and_repeated_rows(spark, docs):
    none = docs.limit(0)
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for step in (keep_good_documents, deduplicate_lines, near_duplicates, mix_documents, lambda d: pack_documents(d, tokenizer, 2)):
        assert step(none).count() == 0
    twice = docs.filter("doc_id in (4, 10)").union(docs.filter("doc_id = 4"))
    assert keep_good_documents(twice).count() == 3
    assert {r.doc_id: r.component_id for r in near_duplicates(twice).collect()} == {4: 4, 10: 10}
    assert sorted(r.doc_id for r in pack_documents(twice, tokenizer, 2).filter("start = 0").collect()) == [4, 4, 10]
