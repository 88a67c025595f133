"""How text filters interact: what each removes in every order in which they could be applied.

Whether a filter does any work depends on those applied before it. For each part of the corpus and each
filter there is a sorted list of the documents that fail it, cut into ranges of ids. What a filter
removes after others is its list without the union of theirs, so no order is ever applied to the texts:
the sizes of these unions and differences, summed over the ranges, answer for all orders at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from payaudit.sources.workspace import shared_dir

# A: few words, B: few different words, C: many capitals, D: marks of code or tables, E: copy of another document.
FILTERS = "ABCDE"
CAPITALS, MARKS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#$%&*|"
COUNTS = ["kept", "removed", "redundant", "good_lost", "toxic_lost"]
# Ids that one range spans, and so the most ids in a list.
RANGE = 1 << 14
# Rows of one text are spread over so many tasks when they look up its first document.
SALTS = 16


def _text_failures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Failures of the filters that need only the text, and a digest of the text."""
    for batch in batches:
        rows = []
        for text in batch.column("text").to_pylist():
            data = (text or "").encode()
            words = data.split()
            rows.append((len(words) < 100, 100 * len(set(words)) < 80 * len(words),
                         100 * (len(data) - len(data.translate(None, CAPITALS))) > 10 * len(text or ""),
                         len(data.translate(None, MARKS)) < len(data), xxh3_128_digest(data)))
        columns = list(zip(*rows)) or [()] * 5
        arrays = [pa.array(c, pa.bool_()) for c in columns[:4]] + [pa.array(columns[4], pa.binary())]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("part"), *arrays], ["doc_id", "part", *"ABCD", "digest"])


def failures(docs: DataFrame) -> DataFrame:
    """Columns doc_id, part (lang, empty for NULL) and one boolean for each of FILTERS."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"), "text")
    judged = (texts.filter("doc_id is not null")
              .mapInArrow(_text_failures, "doc_id long, part string, A boolean, B boolean, C boolean, D boolean, digest binary").checkpoint())
    repeated = (judged.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter("first < last")
                .select("digest", "first", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")))
    return (judged.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int")).join(repeated, ["digest", "salt"], "left")
            .select("doc_id", "part", *"ABCD", F.coalesce(F.col("doc_id") > F.col("first"), F.lit(False)).alias("E")))


def posting_lists(judged: DataFrame, labels: DataFrame) -> DataFrame:
    """Sorted ids by part and range: `docs`, those failing each filter, and the `good` and `toxic` ones.

    `labels` has doc_id, quality and toxic, where 1 stands for yes. An id that it holds twice counts as
    good or toxic if one of its rows says so.
    """
    marks = (labels.filter("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id"))
             .agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")))
    lists = {"docs": F.lit(True)} | {c: F.col(c) for c in (*FILTERS, "good", "toxic")}
    return (judged.join(marks, "doc_id", "left").groupBy("part", F.floor(F.col("doc_id") / RANGE).alias("range"))
            .agg(*[F.array_sort(F.collect_set(F.when(holds, F.col("doc_id")))).alias(name) for name, holds in lists.items()]))


def found_in(ids: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Which of the sorted `ids` the sorted `others` hold. Each is searched for from where it could stand, so long stretches are skipped."""
    if not len(others):
        return np.zeros(len(ids), bool)
    at = np.searchsorted(others, ids)
    return others[np.minimum(at, len(others) - 1)] == ids


def merged(ids: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Sorted union of two sorted lists: the ids that are new are put where they belong among the others."""
    new = ids[~found_in(ids, others)]
    return np.insert(others, np.searchsorted(others, new), new)


def _range_sizes(rows: pd.DataFrame) -> pd.DataFrame:
    """For each filter and each set of filters before it, what it removes from one range of one part."""
    lists = {c: np.asarray(rows[c].iloc[0], "i8") for c in ("docs", *FILTERS, "good", "toxic")}
    gone = {0: lists["docs"][:0]}  # union of the lists, by the filters' bits
    sizes = []
    for before in range(1 << len(FILTERS)):
        if before:
            last = before.bit_length() - 1
            gone[before] = merged(lists[FILTERS[last]], gone[before ^ (1 << last)])
        for name in (name for bit, name in enumerate(FILTERS) if not before >> bit & 1):
            removed = lists[name][~found_in(lists[name], gone[before])]
            sizes.append((name, before, len(lists["docs"]) - len(gone[before]) - len(removed), len(removed), len(lists[name]) - len(removed),
                          found_in(removed, lists["good"]).sum(), found_in(removed, lists["toxic"]).sum()))
    return pd.DataFrame(sizes, columns=["filter", "before", *COUNTS]).assign(part=rows["part"].iloc[0])


def filter_orders(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter removes at each step of every order of the five filters.

    One row per part (lang; NULL and empty are one part), filter_order and step (1 to 5), zeros included.
    Counts of the part's documents: kept after the step, removed by it, redundant (failing its filter but
    removed before), unique_fails (failing its filter only), good_lost and toxic_lost (removed here, by
    `labels`), and shapley: what the filter removes, summed over all orders.

    NULL texts are empty. Rows without doc_id are left out; rows that share one count as one document in
    each part, which fails what any of them fails. An empty table gives no rows, and an empty table of labels no good or
    toxic documents. Other columns are ignored.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    kinds = "part string, filter string, before int, " + ", ".join(f"{c} long" for c in COUNTS)
    sizes = (posting_lists(failures(docs), labels).groupBy("part", "range").applyInPandas(_range_sizes, kinds)
             .groupBy("part", "filter", "before").agg(*[F.sum(c).alias(c) for c in COUNTS]).checkpoint())
    steps = [("".join(order), at + 1, name, sum(1 << FILTERS.index(x) for x in order[:at]))
             for order in permutations(FILTERS) for at, name in enumerate(order)]
    rows = F.broadcast(spark.createDataFrame(steps, "filter_order string, step int, filter string, before int"))  # 600 rows
    taken = sizes.join(rows, ["filter", "before"])
    alone = F.max(F.when(F.bit_count("before") == len(FILTERS) - 1, F.col("removed")))
    totals = taken.groupBy("part", "filter").agg(alone.alias("unique_fails"), F.sum("removed").alias("shapley"))
    return (taken.join(totals, ["part", "filter"])
            .select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"))
