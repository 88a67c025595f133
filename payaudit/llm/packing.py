"""Packing documents into training sequences of a fixed length with little padding.

Documents become pieces of at most one sequence. Pieces are dealt at random into groups of bounded
size, and each group packs its own by first-fit decreasing: the largest piece first, each into the
first sequence with room. A tournament tree over the sequences' free room finds that sequence in
logarithmic time.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payaudit.llm.word_ids import word_ids
from payaudit.sources.workspace import shared_dir

_PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def _pieces(batches: Iterator[pa.RecordBatch], tokenizer_file: str, end_id: int, room: int, with_ids: bool) -> Iterator[pa.RecordBatch]:
    table = word_ids(tokenizer_file)
    end = table.packed([end_id])
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
            ids = np.frombuffer(table.encode(text) + end, table.dtype).astype("<u4")
            for start in range(0, len(ids), room):
                piece = ids[start:start + room].tobytes()
                rows.append((doc_id, start, len(piece) // 4, zlib.crc32(piece), len(ids), piece))
        columns = list(zip(*rows)) or [()] * 6
        arrays = [pa.array(c, pa.int64()) for c in columns[:5]] + [pa.array(columns[5], pa.binary())] * with_ids
        yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"][:len(arrays)])


def first_fit_decreasing(lengths: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset in it of each piece; a length is at most `room`."""
    leaves = 1 << max(0, len(lengths) - 1).bit_length()
    free = [room] * (2 * leaves)  # free[1] is the root: each node has the most room below it
    sequence, offset = np.zeros(len(lengths), "i8"), np.zeros(len(lengths), "i8")
    for i in np.argsort(-lengths, kind="stable").tolist():
        need, node = int(lengths[i]), 1
        while node < leaves:
            node *= 2
            if free[node] < need:
                node += 1
        sequence[i], offset[i] = node - leaves, room - free[node]
        free[node] -= need
        while node > 1:
            node //= 2
            free[node] = max(free[2 * node], free[2 * node + 1])
    return sequence, offset


def _pack_group(pieces: pd.DataFrame, room: int) -> pd.DataFrame:
    sequence, offset = first_fit_decreasing(pieces["length"].to_numpy(), room)
    group = int(pieces["_group"].iloc[0])
    return pieces.drop(columns="_group").assign(sequence_id=(group << 32) + sequence, offset=offset)


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, room: int = 4096,
                   group_pieces: int = 30_000, with_ids: bool = False, seed: int = 7) -> DataFrame:
    """Place every document's ids, each document ending in `end_id`, in sequences of `room` ids.

    One row per piece: doc_id, start (its document's ids before it), length, ids_crc32, doc_tokens,
    sequence_id and offset in the sequence, where pieces follow each other without gaps. `with_ids`
    adds ids (binary: little-endian unsigned 32-bit integers). `group_pieces` is the mean number of
    pieces packed together, which bounds a task's memory. NULL and empty texts hold only the end id;
    rows that share a doc_id are packed apart; an empty table gives no rows. Other columns are ignored.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    kinds = _PIECE + ", ids binary" * with_ids
    pieces = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
              .mapInArrow(partial(_pieces, tokenizer_file=tokenizer_file, end_id=end_id, room=room, with_ids=with_ids), kinds)
              .checkpoint())
    groups = max(1, -(-pieces.count() // group_pieces))
    # The stored pieces keep their places, so a repeated task draws the same groups.
    drawn = F.pmod(F.xxhash64(F.lit(seed), F.monotonically_increasing_id()), F.lit(groups))
    return (pieces.withColumn("_group", drawn).groupBy("_group")
            .applyInPandas(lambda group: _pack_group(group, room), f"{kinds}, sequence_id long, offset long"))
