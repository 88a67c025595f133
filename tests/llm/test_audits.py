"""Filter orders, word use of sources and packing of whole documents against plain versions.

All texts are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter
from itertools import permutations
from string import ascii_lowercase

import numpy as np
import pytest
from tokenizers import Tokenizer

from payaudit.llm import filter_audit, residual_packing, source_divergence

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
# part, digest, bin and n are names that the operators use themselves.
DOCS = "doc_id long, text string, lang string, source string, part string, digest int, bin string, n int"


def _rows() -> list[tuple]:
    rng = random.Random(8)
    names = [a + b for a in "ba CE di fo gu lä né".split() for b in "ran sel tim vok x' 1".split()]
    text = lambda n: " ".join(rng.choice(names) for _ in range(n))
    texts = [None, "", " \t ", "é" * 40_000, "A" * 30 + " b " * 200, text(9000), *[text(rng.randrange(1, 160)) for _ in range(150)],
             *[" ".join(f"w{rng.randrange(400)}" for _ in range(120)) + rng.choice(["", " #", " x"]) for _ in range(60)]]
    texts += [texts[i] for i in (1, 20, 20, 21, 170, 171)]
    return [(i * 331, t, rng.choice(["en", "de", None, ""]), rng.choice(["a", "b", "Ä", None]), "p", 1, "b", 2) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_rows(), DOCS).repartition(3)


def test_filter_orders_match_applying_each_order(spark, docs):
    rows = [(i, text or "", lang or "") for i, text, lang, *_ in _rows()]
    labels = {i: (k % 3 == 0, k % 4 == 0) for k, (i, *_) in enumerate(rows) if k % 5}
    first = {}
    fails = {}
    for i, text, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails[i] = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
                    "D": bool(re.search(r"[#$%&*|]", text)), "E": first.setdefault(text, i) < i}
    want = {}
    for part in {p for *_, p in rows}:
        own = [i for i, _, p in rows if p == part]
        shapley = Counter()
        for order in permutations("ABCDE"):
            kept = own
            for step, name in enumerate(order, 1):
                removed = [i for i in kept if fails[i][name]]
                kept = [i for i in kept if not fails[i][name]]
                shapley[name] += len(removed)
                good, toxic = (sum(labels.get(i, (0, 0))[k] for i in removed) for k in (0, 1))
                alone = sum(fails[i][name] and sum(fails[i].values()) == 1 for i in own)
                want[part, "".join(order), step] = [len(kept), len(removed), sum(fails[i][name] for i in own) - len(removed), alone, good, toxic]
        for (p, order, step), counts in want.items():
            if p == part:
                counts.append(shapley[order[step - 1]])
    marks = spark.createDataFrame([(i, int(g), int(t), "x") for i, (g, t) in labels.items()], "doc_id long, quality int, toxic int, part string")
    found = filter_audit.filter_orders(docs, marks).collect()
    assert len(found) == 600 * 3
    assert {tuple(r[:3]): list(r[3:]) for r in found} == want
    assert filter_audit.filter_orders(docs.limit(0), marks).count() == 0
    assert filter_audit.filter_orders(docs, marks.limit(0)).filter("good_lost + toxic_lost > 0").count() == 0


def test_filter_orders_count_a_repeated_id_once(spark):
    rows = [(1, "#", "en"), (1, "#", "en"), (1, "x", "en"), (None, "#", "en")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    first = filter_audit.filter_orders(table, spark.createDataFrame([(1, 1, None), (1, 0, 1)], "doc_id long, quality int, toxic int"))
    row = first.filter("filter_order = 'DABCE' and step = 1").first()
    assert (row.kept, row.removed, row.good_lost, row.toxic_lost) == (0, 1, 1, 1)


def test_source_divergence_matches_plain_sums(docs):
    groups, totals, holders = {}, {}, {}
    for _, text, lang, source, *_ in _rows():
        terms = ["".join(c.lower() if c.isascii() else c for c in t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        groups.setdefault((lang or "", source or ""), Counter()).update(terms)
        totals.setdefault(lang or "", Counter()).update(terms)
        holders.setdefault(lang or "", Counter()).update(set(terms))
    want = set()
    for (lang, source), counts in groups.items():
        kept = [t for t, n in holders[lang].items() if n >= 3]
        share = lambda c: {t: 1 + 10**9 * (c[t] + 1) // (sum(c[t] for t in kept) + len(kept)) for t in kept}
        own, whole = share(counts), share(totals[lang])
        far = lambda p, q: (p - q) ** 2 // q
        pairs = [(-sum(far(own[t], q) for t, q in share(other).items()), name) for (of, name), other in groups.items() if of == lang and name != source]
        terms = [(-far(own[t], whole[t]), t) for t in kept if counts[t] and own[t] > whole[t]]
        for part, rows in (("pair", sorted(pairs, key=lambda r: (r[0], r[1].encode()))), ("term", sorted(terms, key=lambda r: (r[0], r[1].encode()))[:20])):
            want |= {(lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(rows, 1)}
    found = source_divergence.source_divergence(docs, top=20)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert set(map(tuple, found.collect())) == want
    assert source_divergence.source_divergence(docs.limit(0)).count() == 0


def test_sources_without_terms_are_compared(spark):
    table = spark.createDataFrame([(1, "a b", "en", "x"), (2, None, "en", "y"), (3, "1 2", "fr", "x")], "doc_id long, text string, lang string, source string")
    found = {tuple(r) for r in source_divergence.source_divergence(table).collect()}
    assert found == {("en", "x", "pair", "y", 0, 1), ("en", "y", "pair", "x", 0, 1)}


def test_sources_that_share_no_term_differ_in_all_terms(spark):
    # Every second of 676 terms of equal frequency is one source's, the others are the other source's.
    terms = [a + b for a in ascii_lowercase for b in ascii_lowercase]
    rows = [(3 * k + i, " ".join(terms[k::2]), "en", "xy"[k]) for k in (0, 1) for i in range(3)]
    found = source_divergence.source_divergence(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    used, lacking = 1 + 10**9 * 4 // 1690, 1 + 10**9 // 1690
    value = 338 * ((used - lacking) ** 2 // lacking) + 338 * ((used - lacking) ** 2 // used)
    assert {tuple(r) for r in found.filter("part = 'pair'").collect()} == {("en", "x", "pair", "y", value, 1), ("en", "y", "pair", "x", value, 1)}


def test_whole_document_packing_round_trip(docs):
    rows = residual_packing.pack_whole_documents(docs, TOKENIZER, 0, room=512, with_ids=True).collect()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    total = 0
    for i, text, *_ in _rows():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [(p.piece, p.start) for p in pieces] == [(k, 512 * k) for k in range(-(-len(ids) // 512))]
        assert b"".join(bytes(p.ids) for p in pieces) == ids.tobytes()
        assert all(p.ids_crc32 == zlib.crc32(bytes(p.ids)) and 4 * p.length == len(p.ids) for p in pieces)
        total += len(ids)
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        ends = np.cumsum([n for _, n in sorted(pieces)])
        assert [at for at, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 512
    assert len(sequences) <= 1.1 * total / 512
    assert residual_packing.pack_whole_documents(docs.limit(0), TOKENIZER, 0).count() == 0


def test_open_sequences_merge_over_several_groups(spark, monkeypatch):
    monkeypatch.setattr(residual_packing, "GROUP_BINS", 50)
    rng = np.random.default_rng(3)
    filled = rng.integers(1, 60, 2000)
    table = spark.createDataFrame([(i, int(n)) for i, n in enumerate(filled)], "bin long, filled long")
    placed = sorted(residual_packing.merged_bins(table, 100, 1).collect())
    assert [r.bin for r in placed] == list(range(2000))
    spans = sorted((r.root, r.base, r.base + int(filled[r.bin])) for r in placed)
    for (root, _, end), (after, start, _) in zip(spans, spans[1:]):
        assert start == (end if root == after else 0)
    assert max(end for *_, end in spans) <= 100
    assert len({r.root for r in placed}) <= 1.03 * filled.sum() / 100


def test_best_fit_matches_plain_search():
    lengths = np.random.default_rng(1).integers(1, 101, 400)
    free, want = [], {}
    for i in np.argsort(-lengths, kind="stable"):
        room = min((r for r in free if r >= lengths[i]), default=None)
        want[i] = 0 if room is None else 100 - room
        if room is not None:
            free.remove(room)
        free.append((100 if room is None else room) - lengths[i])
    at, offset = residual_packing.best_fit(lengths, 100)
    assert [want[i] for i in range(400)] == offset.tolist()
    assert at.max() + 1 == len(free) and np.bincount(at, lengths).max() <= 100
