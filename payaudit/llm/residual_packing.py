"""Packing whole documents into few sequences, by best fit in ever larger groups.

Documents are not cut unless they are longer than a sequence. Each task packs the pieces it reads by
best fit: the largest piece first, each into the sequence with the least room that still holds it.
Nearly full sequences are done. The others become items themselves: their groups merge step by step,
as in a tree, and best fit puts them together. So only the few sequences with room to spare ever move
between tasks.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payaudit.llm.word_ids import word_ids
from payaudit.sources.workspace import shared_dir

# Pieces that a task packs at once.
LOCAL_PIECES = 50_000
# Sequences that a task puts together at once, and groups that merge into one.
GROUP_BINS, FAN = 100_000, 8

_PIECE = {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64()}


def best_fit(lengths: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset in it of each item, the largest first; a length is at most `room`."""
    free = defaultdict(list)  # bins by the room they have left
    some = 0  # bit r is set if a bin has r left
    at, offset, bins = np.zeros(len(lengths), "i8"), np.zeros(len(lengths), "i8"), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        fitting = some >> need
        if fitting:
            left = need + (fitting & -fitting).bit_length() - 1
            chosen = free[left].pop()
            if not free[left]:
                some ^= 1 << left
        else:
            left, chosen, bins = room, bins, bins + 1
        at[i], offset[i] = chosen, room - left
        if left > need:
            free[left - need].append(chosen)
            some |= 1 << (left - need)
    return at, offset


def _packed_pieces(batches: Iterator[pa.RecordBatch], tokenizer_file: str, end_id: int, room: int, with_ids: bool) -> Iterator[pa.RecordBatch]:
    """Pieces with their sequence (`bin`), the offset in it and its length (`filled`), packed `LOCAL_PIECES` at a time."""
    table = word_ids(tokenizer_file)
    end = table.packed([end_id])
    first = TaskContext.get().partitionId() << 33
    rows = []

    def packed() -> pa.RecordBatch:
        nonlocal first
        columns = [pa.array(c, kind) for c, kind in zip(zip(*rows), [*_PIECE.values(), pa.binary()])]
        lengths = columns[3].to_numpy()
        at, offset = best_fit(lengths, room)
        filled = np.bincount(at, lengths).astype("i8")
        arrays = [*columns, pa.array(first + at), pa.array(offset), pa.array(filled[at])]
        first += len(filled)
        rows.clear()
        return pa.RecordBatch.from_arrays(arrays, [*_PIECE, *["ids"] * with_ids, "bin", "offset", "filled"])

    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
            ids = np.frombuffer(table.encode(text) + end, table.dtype).astype("<u4")
            for number, start in enumerate(range(0, len(ids), room)):
                piece = ids[start:start + room].tobytes()
                rows.append((doc_id, number, start, len(piece) // 4, zlib.crc32(piece), *[piece] * with_ids))
            if len(rows) >= LOCAL_PIECES:
                yield packed()
    if rows:
        yield packed()


def _merge_bins(bins: pd.DataFrame, room: int) -> pd.DataFrame:
    """Put sequences together: those of one `root` lie in one sequence, `base` tells where."""
    roots, inverse = np.unique(bins["root"], return_inverse=True)
    filled = np.zeros(len(roots), "i8")
    filled[inverse] = bins["filled"]
    at, offset = best_fit(filled, room)
    name = np.full(at.max() + 1, np.iinfo("i8").max)
    np.minimum.at(name, at, roots)
    total = np.bincount(at, filled).astype("i8")
    return bins.assign(root=name[at][inverse], base=bins["base"] + offset[inverse], filled=total[at][inverse])


def merged_bins(bins: DataFrame, room: int, spare: int) -> DataFrame:
    """Where each sequence of `bins` (bin, filled) goes: columns bin, root (a sequence) and base (the offset there).

    A sequence is done once it has at most `spare` left. Groups merge until one is left, or until one
    task would get more than `GROUP_BINS`: what has not found a partner among so many is as good as full.
    """
    kind = "bin long, root long, base long, filled long"
    rows = bins.selectExpr("bin", "bin AS root", "0L AS base", "filled").checkpoint()
    done = rows.limit(0)
    size, groups = rows.count(), 1
    while groups * GROUP_BINS < size:
        groups *= FAN
    while size:
        group = F.pmod(F.xxhash64("root"), F.lit(groups))  # a group of the next step is the union of FAN of these
        rows = rows.groupBy(group).applyInPandas(lambda part: _merge_bins(part, room), kind).checkpoint()
        full = F.col("filled") >= room - spare
        done, left = done.unionByName(rows.filter(full)), rows.filter(~full)
        size = left.select("root").distinct().count()
        if groups == 1 or size * FAN > groups * GROUP_BINS:
            return done.unionByName(left)
        rows, groups = left, groups // FAN
    return done


def pack_whole_documents(docs: DataFrame, tokenizer_file: str, end_id: int, room: int = 2048, spare: int = 16, with_ids: bool = False) -> DataFrame:
    """Place every document's ids, each document ending in `end_id`, in sequences of at most `room` ids.

    Documents longer than `room` are cut into pieces of that length, the last of which may be shorter;
    all others stay whole. One row per piece: doc_id, piece (0, 1, ...), start (its document's ids before
    it), length, ids_crc32, sequence_id and offset in the sequence, where pieces follow each other
    without gaps. `with_ids` adds ids (binary: little-endian unsigned 32-bit integers).

    NULL and empty texts hold only the end id. Rows that share a doc_id or have none are placed apart, and
    an empty table gives no rows. Other columns are ignored.
    """
    shared_dir(docs.sparkSession)
    kinds = "doc_id long, piece int, start long, length long, ids_crc32 long, " + "ids binary, " * with_ids
    pieces = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
              .mapInArrow(partial(_packed_pieces, tokenizer_file=tokenizer_file, end_id=end_id, room=room, with_ids=with_ids),
                          kinds + "bin long, offset long, filled long").checkpoint())
    open_bins = pieces.filter((F.col("offset") == 0) & (F.col("filled") < room - spare)).select("bin", "filled")
    moved = merged_bins(open_bins, room, spare).select("bin", "root", "base")
    return (pieces.join(moved, "bin", "left")
            .withColumn("sequence_id", F.coalesce("root", "bin")).withColumn("offset", F.col("offset") + F.coalesce("base", F.lit(0)))
            .drop("bin", "filled", "root", "base"))
