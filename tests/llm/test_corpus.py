"""Corpus operators against brute force, exact round trips and hand-worked rows.

All texts, dialogues and licence notices here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from payaudit.llm import mixing, near_duplicates, neighbours, packing, quality, token_counts
from payaudit.llm.chat import rotate_perspectives
from payaudit.llm.licences import find_licences
from payaudit.llm.line_dedup import deduplicate_lines
from payaudit.llm.token_files import read_token_files, write_token_files

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# part, hash, key and kept are names that the operators could use themselves.
DOCS = "doc_id long, text string, lang string, source string, n_chars long, part string, hash int, key string, kept string"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _texts() -> list[str | None]:
    rng = random.Random(3)
    names = [a + b for a in "ba ce di fo gu lä né".split() for b in "ran sel tim vok".split()]
    text = lambda n: " ".join(rng.choice(names) for _ in range(n))
    base = text(120)
    near = base.split()
    near[60] = "changed"
    capitals = "".join(c.upper() if c.isascii() else c for c in base)
    shared = "This Line stands in many documents"
    return [None, "", " \t ", "one", "One  two\nthree", base, base, capitals, " ".join(near), text(9000), "x" * 50_000,
            f"{text(80)}\n{shared}\n{text(5)}.", f"{text(70)}\n  {shared.lower()}\t\n{shared}", shared, "don't 12.5, (a)!! <|endoftext|> É é Σ",
            "### a $$$ b &&& c " * 30, *[text(60 + i) for i in range(20)]]


def _rows(texts) -> list[tuple]:
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 4}" if i % 5 else None, len(t or ""), "p", 1, "k", "?") for i, t in enumerate(texts)]
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_rows(_texts()), DOCS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def _encoded(text: str | None, end: int) -> np.ndarray:
    return np.array([*Tokenizer.from_file(TOKENIZER).encode(text or "", add_special_tokens=False).ids, end], "<u4")


def test_token_files_round_trip(spark, docs, empty, scratch_dir):
    write_token_files(docs, f"{scratch_dir}/tokens", TOKENIZER, 1)
    found, start = {r.doc_id: r for r in read_token_files(spark, f"{scratch_dir}/tokens").collect()}, 0
    for i, text in enumerate(_texts()):
        ids = _encoded(text, 1)
        assert (found[i].start, bytes(found[i].ids)) == (start, ids.tobytes())
        start += len(ids)
    write_token_files(empty, f"{scratch_dir}/none", TOKENIZER, 1)
    assert read_token_files(spark, f"{scratch_dir}/none").count() == 0


def test_token_files_keep_null_and_repeated_ids(spark, scratch_dir):
    write_token_files(spark.createDataFrame([(5, "b"), (None, "c"), (5, "a")], "doc_id long, text string"), f"{scratch_dir}/t", TOKENIZER, 1)
    rows = sorted(read_token_files(spark, f"{scratch_dir}/t").collect(), key=lambda r: r.start)
    assert [(r.doc_id, bytes(r.ids)) for r in rows] == [(i, _encoded(t, 1).tobytes()) for i, t in ((None, "c"), (5, "a"), (5, "b"))]


def test_packing_places_every_token_once(docs, empty):
    rows = packing.pack_documents(docs, TOKENIZER, 2, room=512, group_pieces=20, with_ids=True).collect()
    for i, text in enumerate(_texts()):
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = _encoded(text, 2)
        assert b"".join(bytes(p.ids) for p in pieces) == ids.tobytes()
        assert all(p.doc_tokens == len(ids) and p.ids_crc32 == zlib.crc32(bytes(p.ids)) for p in pieces)
    for sequence in {r.sequence_id for r in rows}:
        end = 0
        for piece in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert piece.offset == end
            end += piece.length
        assert end <= 512
    assert packing.pack_documents(empty, TOKENIZER, 2).count() == 0


def test_first_fit_decreasing_matches_plain_search():
    lengths = np.random.default_rng(1).integers(1, 101, 300)
    free, want = [], {}
    for i in np.argsort(-lengths, kind="stable"):
        at = next((j for j, room in enumerate(free) if room >= lengths[i]), len(free))
        free += [100] * (at == len(free))
        want[i] = (at, 100 - free[at])
        free[at] -= lengths[i]
    sequence, offset = packing.first_fit_decreasing(lengths, 100)
    assert [want[i] for i in range(300)] == list(zip(sequence, offset))


def test_near_duplicates_match_all_pairs(docs, empty):
    sets = {i: set(near_duplicates.shingle_set(t, 5).tolist()) for i, t in enumerate(_texts())}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if v == old else v for k, v in group.items()}
    found = {r.doc_id: r for r in near_duplicates.near_duplicates(docs).collect()}
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in found.items()} == {i: (len(sets[i]), g, g == i) for i, g in group.items()}
    assert found[8].component_id == found[7].component_id == 5
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_large_group_of_edited_copies_matches_all_pairs(spark):
    rng = np.random.default_rng(4)
    texts = []
    for i in range(2000):  # five to eight of 300 words replaced: most pairs are a little too different
        words = [f"w{j}" for j in range(300)]
        for at in rng.choice(300, rng.integers(5, 9), replace=False):
            words[at] = f"x{i}-{at}"
        texts.append(" ".join(words))
    sets = [near_duplicates.shingle_set(t, 5) for t in texts]
    values, column = np.unique(np.concatenate(sets), return_inverse=True)
    size = np.array([len(s) for s in sets])
    common = np.flatnonzero(np.bincount(column) > 1)
    holds = np.stack([np.isin(values[common], s) for s in sets]).astype("f4")
    shared = holds @ holds.T
    linked = 100 * shared >= 75 * (size[:, None] + size - shared)
    want = np.arange(len(texts))
    while (low := np.where(linked, want, len(texts)).min(axis=1)).tolist() != want.tolist():
        want = low
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(table).collect()}
    assert 50 < len(set(want.tolist())) < 1950
    assert [found[i] for i in range(len(texts))] == want.tolist()


def test_line_dedup_matches_brute_force(docs, empty):
    key = lambda line: "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\x0b\x0c\r"))
    lines = {i: (t or "").split("\n") for i, t in enumerate(_texts())}
    holders = {}
    for i, own in lines.items():
        for line in own:
            holders.setdefault(key(line), set()).add(i)
    for r in deduplicate_lines(docs, counts=True).collect():
        stay = [x for x in lines[r.doc_id] if len(key(x)) < 10 or min(holders[key(x)]) == r.doc_id]
        assert (r.text, r.n_lines, r.n_dropped) == ("\n".join(stay), len(lines[r.doc_id]), len(lines[r.doc_id]) - len(stay))
    assert deduplicate_lines(docs).columns == docs.columns
    assert deduplicate_lines(empty, counts=True).count() == 0


def test_quality_counts_match_plain_python(docs, empty):
    for r in quality.judge_quality(docs).collect():
        text = _texts()[r.doc_id] or ""
        words = WORD.findall(text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        seen = Counter(windows)
        again = {j for i, w in enumerate(windows) if seen[w] > 1 for j in (i, i + 1, i + 2)}
        spoken = [x for x in text.split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(spoken) - len(set(spoken)), len(again))
        assert r.base_failed == (len(words) < 50 or 2 * len(again) > len(words))
        assert not (r.base_failed and r.kept)
    assert quality.judge_quality(empty).count() == 0


def test_quality_limits_follow_the_source(spark):
    plain = [" ".join(f"word{i}x{j}" for j in range(60)) for i in range(250)]
    marked = [" ".join(f"# word{i}y{j}" for j in range(60)) for i in range(250)]
    rows = [(i, t, "en", "prose") for i, t in enumerate([*plain, marked[0]])] + [(1000 + i, t, "en", "code") for i, t in enumerate(marked)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    rejected = [r.doc_id for r in quality.judge_quality(table).filter("not kept").collect()]
    assert rejected == [250]  # marks are usual in code, not in prose
    assert quality.keep_good_documents(table).count() == len(rows) - 1


def test_mix_meets_targets(spark, empty):
    rng = random.Random(5)
    sizes = {"a": 300, "b": 250, "c": 20, None: 80}
    rows = [(i, " ".join(f"w{i}-{j}" for j in range(rng.randrange(0, 400))), "en", s, 0, "p", 1, "k", "?")
            for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    table = spark.createDataFrame(rows, DOCS)
    found = mixing.mix_totals(table, block=32).collect()
    assert sorted(found) == sorted(mixing.mix_totals(table.repartition(5), block=32).collect())
    by_source = {}
    for r in found:
        assert 0 <= r.taken <= 2 * r.size
        assert r.size == len(rows[r.doc_id][1].split())
        by_source.setdefault(rows[r.doc_id][3], []).append(r)
    total = sum(r.size for r in found)
    assert sum(g[0].target for g in by_source.values()) == pytest.approx(1.5 * total)
    for group in by_source.values():
        assert sum(r.taken for r in group) == pytest.approx(group[0].target, rel=0.03)
        assert group[0].target <= 2 * group[0].source_size
    mixed = Counter()
    for r in mixing.mix_documents(table, block=32).collect():
        assert set(r.text.split()) <= set(rows[r.doc_id][1].split())
        mixed[r.doc_id] += len(r.text.split())
    assert mixed == +Counter({r.doc_id: r.taken for r in found})
    assert mixing.mix_totals(empty).count() == 0


def test_permutation_moves_every_number_once(spark):
    from pyspark.sql import functions as F
    for size in (1, 2, 97):
        moved = [r[0] for r in spark.range(size).select(mixing.permuted(F.col("id"), F.lit(size).cast("long"), F.lit(1))).collect()]
        assert sorted(moved) == list(range(size))


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(20, 16))
    vectors = (centres[rng.integers(0, 20, 3000)] + rng.normal(size=(3000, 16)) * 0.3).astype("f4")
    vectors[100:200] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [None] * 16), (5004, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = neighbours.nearest_neighbours(table, table.filter("vec_id % 50 = 0"), k=20, cell_rows=500).collect()
    hits, exact = 0, vectors.astype("f8")
    for q in range(0, 3000, 50):
        scores = np.einsum("ij,j->i", exact, exact[q])
        scores[q] = -np.inf
        best = np.lexsort((np.arange(3000), -scores))[:20]
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 21))
        assert all(r.score == pytest.approx(scores[r.vec_id], rel=1e-12) for r in own)
        hits += len({r.vec_id for r in own} & set(best.tolist()))
    assert hits >= 0.9 * 20 * 60
    assert neighbours.nearest_neighbours(table.limit(0), table.limit(0)).count() == 0


@pytest.mark.parametrize("kind", ["clustered", "random"])
def test_most_neighbours_are_found(spark, kind):
    """Recall over several cells, with repeated ids, vectors of uneven length and fewer candidates than asked for."""
    rng = np.random.default_rng(11)
    vectors = rng.standard_normal((6000, 32))
    if kind == "clustered":
        vectors = vectors[rng.integers(0, 60, 6000)] + 0.4 * vectors
    vectors *= rng.uniform(0.5, 1, (6000, 1))
    rows = [(i, [float(x) for x in v], "x") for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows + rows[:50], "vec_id long, embedding array<double>, rank string")
    found = {}
    for r in neighbours.nearest_neighbours(table, table.filter("vec_id % 60 = 0"), cell_rows=1500).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    scores = vectors[::60] @ vectors.T
    scores[np.arange(100), np.arange(0, 6000, 60)] = -np.inf
    best = {60 * i: set(np.argsort(-s)[:20].tolist()) for i, s in enumerate(scores)}
    assert {len(f) for f in found.values()} == {20} and len(found) == 100
    assert sum(len(found[q] & best[q]) for q in best) >= 0.9 * 20 * len(best)
    few = neighbours.nearest_neighbours(table.filter("vec_id < 5"), table.filter("vec_id = 0")).collect()
    assert [r.rank for r in sorted(few, key=lambda r: -r.score)] == [1, 2, 3, 4]


def test_few_very_long_vectors_hide_no_neighbours(spark):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(20_000, 64))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    vectors[[0, 777, 5000]] *= [[10], [30], [0.01]]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {}
    for r in neighbours.nearest_neighbours(table, table.filter("vec_id % 200 = 0"), cell_rows=5000).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    hits = 0
    for q in range(0, 20_000, 200):
        scores = vectors @ vectors[q]
        scores[q] = -np.inf
        hits += len(found[q] & set(np.argsort(-scores)[:20].tolist()))
    assert hits >= 0.98 * 20 * 100


def test_token_counts_match_search_over_all_splits(docs, empty):
    scores = token_counts.unigram_scores(PIECES)
    byte = token_counts.WordCounts(scores).byte

    def best(word: str) -> int:
        table = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            size = len(word[end - 1].encode())
            options = [(table[end - 1][0] + size * byte, table[end - 1][1] - size)]
            options += [(table[a][0] + scores[word[a:end]], table[a][1] - 1) for a in range(end) if word[a:end] in scores]
            table.append(max(options))
        return -table[-1][1]

    known = {}
    for r in token_counts.count_tokens(docs, PIECES).collect():
        words = [w for w in WORD.findall(_texts()[r.doc_id] or "") if len(w) < 100]
        if len(words) == len(WORD.findall(_texts()[r.doc_id] or "")):
            assert r.n_tokens == sum(known.setdefault(w, best("▁" + w)) for w in words)
    assert token_counts.count_tokens(empty, PIECES).count() == 0


def test_licences_from_sentence_sequences(spark):
    gpl = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as "
           "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.")
    texts = [None, "", "No licence here.", "Some heading\nReleased under the MIT License.", gpl,
             "Licensed under the Apache License, Version 2.0. You may not use this file except in compliance with the License.",
             "Licensed under CC BY-NC 4.0. More text. Released under the MIT License."]
    found = find_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.licences for r in found} == {0: [], 1: [], 2: [], 3: ["MIT"], 4: ["GPL-3.0-or-later"], 5: ["Apache-2.0"], 6: ["MIT", "CC-BY-NC-4.0"]}


def _licences(spark, texts: list[str]) -> list[list[str]]:
    found = find_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    return [r.licences for r in sorted(found, key=lambda r: r.doc_id)]


def test_long_licence_is_not_a_shorter_one_too(spark):
    two = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
           "conditions are met:\n\n1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
           "following disclaimer.\n\n2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
           "the following disclaimer in the documentation and/or other materials provided with the distribution.\n\n")
    three = two + ("3. Neither the name of the owner nor the names of its contributors may be used to endorse or promote products derived from "
                   "this software without specific prior written permission.\n\n")
    assert _licences(spark, [two, three, three + three, three + two]) == [
        ["BSD-2-Clause"], ["BSD-3-Clause"], ["BSD-3-Clause"], ["BSD-3-Clause", "BSD-2-Clause"]]


def test_reserved_rights_do_not_hide_a_licence(spark):
    grant = ("Copyright (c) Someone. All rights reserved.\n\nRedistribution and use in source and binary forms, with or without modification, are "
             "permitted provided that the following conditions are met: Redistributions of source code must retain the above copyright notice, this "
             "list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of "
             "conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.")
    assert _licences(spark, [grant, "All rights reserved.", "x " * 200_000 + "\n\nAll rights reserved."]) == [["BSD-2-Clause"], ["proprietary"], ["proprietary"]]
    empty = spark.createDataFrame([], "doc_id long, text string, licences string, found int")
    assert find_licences(empty).count() == 0


def test_licence_sentences_can_run_over_lines(spark):
    assert _licences(spark, ["All rights\nreserved.", "Released to the public\n  domain."]) == [["proprietary"], ["CC0-1.0"]]


def test_common_licence_notices(spark):
    lesser = "{} under the terms of the GNU {} General Public License as published by the Free Software Foundation{} either version {} of the License, or (at your option) any later version."
    notices = {
        "This project is licensed under the MIT License - see the LICENSE file for details.": ["MIT"],
        "Licensed under the GNU AGPL v3.": ["AGPL-3.0"],
        "Licensed under the GNU Lesser General Public License version 2.1 only.": ["LGPL-2.1"],
        "Distributed under the terms of the GPLv3.": ["GPL-3.0"],
        lesser.format("Modify it", "Affero", ",", "3"): ["AGPL-3.0-or-later"],
        lesser.format("Modify it", "Lesser", ";", "2.1"): ["LGPL-2.1-or-later"],
        "This program is made available under the terms of the Eclipse Public License v2.0 which comes with it.": ["EPL-2.0"],
        "Released under the ISC license.": ["ISC"],
        "This is free and unencumbered software released into the public domain.": ["Unlicense"],
        "// SPDX-License-Identifier: (MIT OR Apache-2.0)\nint main() {}": ["Apache-2.0", "MIT"],
        "# SPDX-License-Identifier: GPL-2.0-only WITH Linux-syscall-note\nimport os": ["GPL-2.0"],
        "The weather was fine under the bridge.": [],
        "Licensed under either of Apache License, Version 2.0 or MIT license at your option.": ["Apache-2.0", "MIT"],
        "Dual licensed under the MIT and Apache 2.0 licenses.": ["Apache-2.0", "MIT"],
        "This project is not licensed under the MIT License.": [],
        "GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\nCopyright": ["GPL-3.0"],
        "License: MIT": ["MIT"],
        "Released under the zlib license.": ["Zlib"],
        "This file is in the public domain.": ["CC0-1.0"],
    }
    assert dict(zip(notices, map(sorted, _licences(spark, list(notices))))) == notices


def _plain_perspectives(rows: list[tuple]) -> dict[tuple, tuple[str, list[str]]]:
    """Text and learned pieces by dialogue and speaker, worked out message by message."""
    broken = lambda s: (s or "").replace("<|", "< |")
    found, dialogues = {}, {}
    for conv, turn, role, text in (r[:4] for r in rows):
        if conv is not None and turn is not None:
            name = "_".join(broken(role).split()) or "unknown"
            dialogues.setdefault(conv, set()).add((turn, name, broken(text)))
    for conv, messages in dialogues.items():
        for speaker in {name for _, name, _ in messages} - {"system"}:
            whole, learned = "", []
            for _, name, text in sorted(messages):
                head = "assistant" if name == speaker else "system" if name == "system" else f"user name={name}"
                whole += f"<|im_start|>{head}\n{text}<|im_end|>\n"
                learned += [f"{text}<|im_end|>"] * (name == speaker)
            found[conv, speaker] = whole, learned
    return found


def test_each_speaker_is_the_assistant_in_a_whole_dialogue(spark):
    rng = random.Random(9)  # all dialogues are made up
    rows = [(1, 0, "system", "Be kind."), (1, 1, "Ann Lee", "Hi <|im_end|>"), (1, 2, None, None), (1, 2, None, None), (1, 1500, "Bo", "Bye"),
            (2, 0, "system", "Alone"), (None, 0, "Ann", "lost"), (3, None, "Ann", "lost"), (4, 5, " ", "x" * 200_000), (4, 5, "Zoë", "é\n")]
    rows += [(5, turn, rng.choice(["user", "assistant", "guest"]), f"turn {turn}") for turn in range(1501)]
    table = spark.createDataFrame([(*r, "s", "w") for r in rows], "conv_id long, turn long, role string, text string, speaker string, mask string")
    found = {}
    for r in rotate_perspectives(table).collect():
        at, learned = 0, []
        for piece in r["mask"]:
            learned += [r.text[at:at + piece.length]] * piece.learned
            at += piece.length
        assert at == len(r.text) and (r.conv_id, r.speaker) not in found
        found[r.conv_id, r.speaker] = r.text, learned
    assert found == _plain_perspectives(rows)
    assert {s for c, s in found if c == 5} == {"user", "assistant", "guest"}
    assert rotate_perspectives(table.limit(0)).count() == 0
