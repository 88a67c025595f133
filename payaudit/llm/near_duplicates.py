"""Near-duplicate documents by MinHash signatures in an LSH forest.

A document is the set of its distinct word shingles. Documents with the same set are copies, of
which one goes on. Its signature (the smallest value of its shingles under each of many hash
functions) is cut into several keys, and all documents are sorted once by each key. Similar
documents share long key prefixes and so stand near each other. How deep a prefix must match
depends on the region: where few documents share a short prefix all of them are compared, where
many do, a longer one is needed, down to the direct neighbours.

Candidates that a sketch of the signature finds similar are confirmed on the full sets. They are
confirmed in rounds: each group of linked documents puts forward its most similar untested pairs
with other groups. A pair inside one group could change nothing, so a group of many near copies
costs about one comparison per document, not one per pair.

Where many documents share long prefixes, those of similar ones can still lie far apart. Groups that
meet in such crowded regions form a crowd. Its documents outside its largest group are compared with
all others of the crowd on their full sets, in blocks spread over tasks: first with a few blocks, which
joins most of what belongs together, then with the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from payaudit.operators.graph import connected_components, smallest_reached
from payaudit.sources.workspace import shared_dir

ORDERS, DEPTH = 16, 8
# Regions with at most so many documents are compared in full.
REGION = 8
# Larger regions that share so many hash values are crowded. Of two documents with a similarity of 0.75, all but 0.02 % share them in some order.
CROWD_DEPTH = 3
# Crowds are compared in blocks of about so many documents, or so many shingles if that is less.
BLOCK_DOCS, BLOCK_SHINGLES = 500, 500_000
_COLUMNS = 4096
# A sketch has four bits of each hash value. Its estimate is off by 0.04 on average at a similarity of 0.75.
MARGIN = 0.16
# Ids of at most so many documents, 8 MB, are sent to every task.
MOST_BROADCAST = 1_000_000
# Few candidate pairs are worked on in few tasks, one for so many.
_PAIRS_PER_TASK = 2_000

_random = np.random.default_rng(20)
_FACTORS = _random.integers(0, 1 << 63, ORDERS * DEPTH, "u8")[:, None] * np.uint64(2) + np.uint64(1)
_SHIFTS = _random.integers(0, 1 << 63, ORDERS * DEPTH, "u8")[:, None]
_PLACES = _random.integers(0, 1 << 63, 64, "u8") * np.uint64(2) + np.uint64(1)


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the shingles of `words` words, A-Z lower-cased.

    A text with fewer words is one shingle; one without words has none.
    """
    tokens = (text or "").encode().lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, tokens), "u8", len(tokens))
    size = min(words, len(hashes))
    if not size:
        return hashes
    mixed = np.full(len(hashes) - size + 1, size, "u8")
    for i in range(size):
        mixed += hashes[i:len(hashes) - size + 1 + i] * _PLACES[i]
    mixed ^= mixed >> np.uint64(32)
    mixed *= _PLACES[-1]
    return np.unique(mixed ^ (mixed >> np.uint64(29)))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The high 32 bits of the smallest value under each hash function."""
    lowest = np.full(len(_FACTORS), np.iinfo("u8").max, "u8")
    for i in range(0, len(shingles), 2048):
        np.minimum(lowest, (shingles[i:i + 2048] * _FACTORS + _SHIFTS).min(axis=1), out=lowest)
    return (lowest >> np.uint64(32)).astype(">u4")


def _sketches(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, digests, signatures, sketches = [], [], [], []
        for text in batch.column("text").to_pylist():
            shingles = shingle_set(text, words)
            sizes.append(len(shingles))
            digests.append(xxh3_128_digest(shingles.tobytes()))
            lowest = signature(shingles)
            signatures.append(lowest.tobytes())
            sketches.append((lowest[::2] % 16 * 16 + lowest[1::2] % 16).astype("u1").tobytes())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                                          pa.array(signatures, pa.binary()), pa.array(sketches, pa.binary())],
                                         ["doc_id", "n_shingles", "digest", "signature", "sketch"])


def _rows(column: pa.Array, dtype: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(len(column), -1)


def _neighbours(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Candidate pairs among sorted rows.

    A pair cut apart by the end of a batch is met in other orders.
    """
    for batch in batches:
        doc, order = (batch.column(c).to_numpy() for c in ("doc_id", "order"))
        keys, sketch = _rows(batch.column("key"), ">u4"), _rows(batch.column("sketch"), "u1")
        same = (keys[1:] == keys[:-1]) & (order[1:] == order[:-1])[:, None]
        shared = np.logical_and.accumulate(same, axis=1).sum(axis=1)  # prefix length of each row and the next
        region = np.zeros((DEPTH + 1, len(doc)), "i8")  # rows that share a row's prefix of each length
        for depth in range(1, DEPTH + 1):
            run = np.concatenate([[0], np.cumsum(shared < depth)])
            region[depth] = np.bincount(run)[run]
        common, found = shared, []
        for ahead in range(1, min(REGION, len(doc))):
            if ahead > 1:
                common = np.minimum(common[:-1], shared[ahead - 1:])
            i = np.flatnonzero((common > 0) & ((ahead == 1) | (region[common, np.arange(len(common))] <= REGION)))
            unlike = sketch[i] ^ sketch[i + ahead]
            equal = ((unlike & 15 == 0).sum(axis=1) + (unlike & 240 == 0).sum(axis=1)) / (ORDERS * DEPTH)
            score = (equal - 1 / 16) * 16 / 15
            near = score >= least
            found.append((doc[i][near], doc[i + ahead][near], score[near]))
        if found:
            left, right, score = map(np.concatenate, zip(*found))
            yield pa.RecordBatch.from_pydict({"a": np.minimum(left, right), "b": np.maximum(left, right), "score": score})


def _sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_set(text, words).view("i8") for text in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.list_(pa.int64()))], ["doc_id", "shingles"])


def _by_order(sketches: DataFrame, depth: int, *columns: str) -> DataFrame:
    """Each row once for every order, with the first `depth` hash values of its key there."""
    orders = F.explode(F.sequence(F.lit(0), F.lit(ORDERS - 1)))
    return (sketches.select("signature", *columns, orders.alias("order"))
            .select("order", F.substring("signature", F.col("order") * (4 * DEPTH) + 1, F.lit(4 * depth)).alias("key"), *columns))


def candidate_pairs(sketches: DataFrame, least: float) -> DataFrame:
    """Distinct pairs a < b of documents whose estimated similarity, their score, is at least `least`."""
    n = int(sketches.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_rows = (_by_order(sketches, DEPTH, "doc_id", "sketch")
                   .repartitionByRange(n, "order", "key", "doc_id").sortWithinPartitions("order", "key", "doc_id"))
    return (sorted_rows.mapInArrow(partial(_neighbours, least=least), "a long, b long, score double")
            .filter("a < b").groupBy("a", "b").agg(F.max("score").alias("score")))


def confirmed_links(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs (a, b) whose sets share `percent` % of their union, enough of them to join all that any would."""
    members = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct().checkpoint()
    if members.count() <= MOST_BROADCAST:
        members = F.broadcast(members)  # else the texts are shuffled
    sets = (docs.join(members, "doc_id", "left_semi").mapInArrow(partial(_sets, words=words), "doc_id long, shingles array<long>")
            .checkpoint())
    tasks = pairs.count() // _PAIRS_PER_TASK + 1
    untested, best = pairs.select("*", F.col("a").alias("group_a"), F.col("b").alias("group_b")).coalesce(tasks), 1
    links = pairs.select("a", "b").limit(0)
    while not untested.isEmpty():
        offered = untested.select("*", F.explode(F.array("group_a", "group_b")).alias("of"))
        rank = F.row_number().over(Window.partitionBy("of").orderBy(F.desc("score"), "a", "b"))
        chosen = (offered.withColumn("rank", rank).filter(F.col("rank") <= best)
                  .select("a", "b", "group_a", "group_b").distinct())
        shared = F.size(F.array_intersect("set_a", "set_b"))
        tested = (chosen.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
                  .select("a", "b", "group_a", "group_b",
                          (100 * shared >= percent * (F.size("set_a") + F.size("set_b") - shared)).alias("linked"))
                  .groupBy("a", "b", "group_a", "group_b").agg(F.max("linked").alias("linked")).coalesce(tasks).checkpoint())
        new = tested.filter("linked")
        links = links.unionByName(new.select("a", "b"))
        untested = untested.join(tested.select("a", "b"), ["a", "b"], "left_anti").coalesce(tasks).checkpoint()
        if not untested.isEmpty():
            joined = connected_components(new, "group_a", "group_b")
            for side in ("group_a", "group_b"):
                untested = (untested.join(joined.toDF(side, "now"), side, "left")
                            .withColumn(side, F.coalesce("now", side)).drop("now"))
            untested = untested.filter("group_a != group_b").coalesce(tasks).checkpoint()
        best *= 8
    return links


def shared_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many shingles each set on the left shares with each on the right."""
    sets, n = [*left, *right], len(left)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values, column = np.unique(np.concatenate(sets), return_inverse=True)
    both = np.bincount(column[owner < n], minlength=len(values)).astype(bool) & np.bincount(column[owner >= n], minlength=len(values)).astype(bool)
    owner, column = owner[both[column]], (np.cumsum(both) - 1)[column[both[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((n, len(right)), "f4")
    for start in range(0, int(both.sum()), _COLUMNS):
        part = slice(*np.searchsorted(column, [start, start + _COLUMNS]))
        holds = np.zeros((len(sets), _COLUMNS), "f4")
        holds[owner[part], column[part] - start] = 1
        shared += holds[:n] @ holds[n:].T
    return shared


def _block_links(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links between the groups in two parts of a crowd, only as many as join all groups that any would."""
    groups, group = np.unique(rows["component"], return_inverse=True)
    first, second = (np.flatnonzero(rows["part"] == rows[side]) for side in ("first", "second"))
    label = np.arange(len(groups))
    if len(groups) > 1 and len(first) and len(second):
        sets = rows["shingles"].to_numpy()
        shared = shared_counts(list(sets[first]), list(sets[second]))
        size = np.array([len(s) for s in sets])
        linked = 100 * shared.astype("f8") >= percent * (size[first][:, None] + size[second] - shared)
        i, j = np.nonzero(linked & (group[first][:, None] != group[second]))
        label = smallest_reached(group[first[i]], group[second[j]], len(groups))
    moved = label != np.arange(len(groups))
    return pd.DataFrame({"a": groups[moved], "b": groups[label[moved]]})


def _crowds(placed: DataFrame) -> DataFrame:
    """Groups that meet in crowded regions, by the smallest of them: columns component, crowd."""
    region = ["order", "key"]
    present = _by_order(placed, CROWD_DEPTH, "component").groupBy(*region, "component").agg(F.count(F.lit(1)).alias("n"))
    mixed = (present.groupBy(region).agg(F.sum("n").alias("n"), F.min("component").alias("low"), F.max("component").alias("high"))
             .filter((F.col("n") > REGION) & (F.col("low") < F.col("high"))).select(*region, "low"))
    return connected_components(present.join(mixed, region), "component", "low").toDF("component", "crowd")


def _in_parts(members: DataFrame) -> DataFrame:
    """Deal each crowd's documents into parts: first those outside its largest group, in `loose` parts, then that group."""
    groups = members.groupBy("crowd", "component").agg(F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("shingles"))
    largest = F.max_by("component", F.struct("n", "component"))
    parts = lambda of: F.ceil(F.greatest(F.sum(F.when(of, F.col("n"))) / BLOCK_DOCS, F.sum(F.when(of, F.col("shingles"))) / BLOCK_SHINGLES))
    main = groups.groupBy("crowd").agg(largest.alias("main"))
    split = (groups.join(main, "crowd").groupBy("crowd", "main")
             .agg(parts(F.col("component") != F.col("main")).alias("loose"), parts(F.col("component") == F.col("main")).alias("firm"))
             .filter("loose > 0"))
    draw = F.xxhash64("doc_id")
    part = F.when(F.col("component") == F.col("main"), F.col("loose") + F.pmod(draw, "firm")).otherwise(F.pmod(draw, "loose"))
    return members.join(split, "crowd").withColumn("part", part)


def crowd_links(placed: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) that are still missing between groups of one crowd.

    `placed` has doc_id, component (its group so far), n_shingles and signature.
    """
    members = placed.join(_crowds(placed), "component").select("doc_id", "crowd", "component", "n_shingles").checkpoint()
    links = members.select(F.col("component").alias("a"), F.col("component").alias("b")).limit(0)
    if members.isEmpty():
        return links
    ids = members.select("doc_id")
    if members.count() <= MOST_BROADCAST:
        ids = F.broadcast(ids)  # else the texts are shuffled
    sets = docs.join(ids, "doc_id", "left_semi").mapInArrow(partial(_sets, words=words), "doc_id long, shingles array<long>").checkpoint()
    # A few blocks join most of what belongs together. Then fewer documents are left to compare, and few links are found more than once.
    near = (F.col("second") - F.col("first") <= 1) | (F.col("second") == F.col("loose"))
    for chosen in (near, F.lit(True)):
        dealt = _in_parts(members)
        last = F.when(F.col("component") == F.col("main"), F.col("loose")).otherwise(F.col("loose") + F.col("firm")) - 1
        blocks = (dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), last)))
                  .withColumn("first", F.least("part", "other")).withColumn("second", F.greatest("part", "other")).filter(chosen)
                  .join(sets, "doc_id").select("crowd", "component", "part", "first", "second", "shingles"))
        new = (blocks.groupBy("crowd", "first", "second").applyInPandas(lambda rows: _block_links(rows, percent), "a long, b long")
               .distinct().checkpoint())
        links = links.unionByName(new)
        members = _moved(members, connected_components(new, "a", "b")).checkpoint()
    return links


def _moved(rows: DataFrame, joined: DataFrame) -> DataFrame:
    """Replace each `component` that has been joined to others by the smallest of them."""
    return (rows.join(joined.toDF("component", "now"), "component", "left")
            .withColumn("component", F.coalesce("now", "component")).drop("now"))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 75) -> DataFrame:
    """Group documents linked by sets that share at least `percent` % of their union.

    One row per row of `docs`: doc_id, n_shingles, component_id (the smallest doc_id that links lead
    to, its own included) and kept (true for that smallest one). Texts without words, NULL ones
    included, and rows without doc_id are linked with nothing and kept. Rows that share a doc_id
    count as one document with the links of each. An empty table gives no rows; other columns are ignored.
    """
    shared_dir(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = (texts.mapInArrow(partial(_sketches, words=words), "doc_id long, n_shingles long, digest binary, signature binary, sketch binary")
                .checkpoint())
    in_play = sketches.filter("n_shingles > 0 and doc_id is not null")
    first = (in_play.groupBy("digest").agg(F.min(F.struct("doc_id", "signature", "sketch", "n_shingles")).alias("first"))
             .select("digest", "first.*").checkpoint())
    least = percent / 100 - MARGIN
    pairs = candidate_pairs(first, least).checkpoint()
    copies = (in_play.join(first.select("digest", F.col("doc_id").alias("first_id")), "digest")
              .filter("doc_id != first_id").select(F.col("doc_id").alias("a"), F.col("first_id").alias("b")))
    groups = connected_components(confirmed_links(pairs, texts, words, percent).unionByName(copies), "a", "b").withColumnRenamed("node", "doc_id")
    placed = first.join(groups, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    joined = connected_components(crowd_links(placed, texts, words, percent), "a", "b")
    grouped = sketches.join(groups, "doc_id", "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component"))
    return (_moved(grouped, joined).select("doc_id", "n_shingles", F.col("component").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
