"""Token ids of a corpus as flat binary files that training jobs can memory-map.

Each partition of documents, in ascending doc_id order, becomes three files: `.tokens` (ids of all
its documents, end ids included), `.offsets` (64-bit: where each document starts, then the end) and
`.docs` (64-bit document ids). An index table has one row per partition; prefix sums over it give
each partition's first token in the whole corpus.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payaudit.llm.word_ids import word_ids

# Stands for a NULL doc_id in the files; such documents come first.
NO_ID = -(1 << 63)


def _write_part(batches: Iterator[pa.RecordBatch], folder: str, tokenizer_file: str, end_id: int) -> Iterator[pa.RecordBatch]:
    ids = word_ids(tokenizer_file)
    end = ids.packed([end_id])
    part = TaskContext.get().partitionId()
    # A repeated task writes files of its own; the index names those of the one that counted.
    files, path = FileSystem.from_uri(f"{folder}/part-{part:06d}-{uuid.uuid4().hex}")
    n_docs = n_tokens = 0
    with (files.open_output_stream(f"{path}.tokens") as tokens, files.open_output_stream(f"{path}.offsets") as offsets,
          files.open_output_stream(f"{path}.docs") as docs):
        offsets.write(np.zeros(1, "<u8").tobytes())
        for batch in batches:
            lengths = []
            for text in batch.column("text").to_pylist():
                encoded = ids.encode(text) + end
                tokens.write(encoded)
                lengths.append(len(encoded) // ids.dtype.itemsize)
            ends = n_tokens + np.cumsum(lengths, dtype="<u8")
            offsets.write(ends.astype("<u8").tobytes())
            docs.write(batch.column("doc_id").to_numpy(zero_copy_only=False).astype("<i8").tobytes())
            n_docs, n_tokens = n_docs + len(lengths), int(ends[-1]) if lengths else n_tokens
    yield pa.RecordBatch.from_pydict({"part": [part], "file": [path.rsplit("/", 1)[-1]], "id_type": [ids.dtype.str],
                                      "n_docs": [n_docs], "n_tokens": [n_tokens]})


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int) -> None:
    """Write the ids of every document's whole text, each followed by `end_id`, below `folder`.

    `folder` must be new and on storage that all executors share. NULL and empty texts hold only the
    end id. Rows that share a doc_id are kept, in order of their texts; an empty table gives an
    empty index. Other columns are ignored.
    """
    spark = docs.sparkSession
    files, path = FileSystem.from_uri(folder)
    files.create_dir(path, recursive=True)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (docs.select(F.coalesce("doc_id", F.lit(NO_ID)).cast("long").alias("doc_id"), "text")
     .repartitionByRange(n, "doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(partial(_write_part, folder=folder, tokenizer_file=tokenizer_file, end_id=end_id),
                 "part long, file string, id_type string, n_docs long, n_tokens long")
     .write.parquet(f"{folder}/index"))


def _mapped(uri: str, dtype: str) -> np.ndarray:
    """Memory-map a file; one on remote storage is first copied to a file that goes when closed."""
    files, path = FileSystem.from_uri(uri)
    if isinstance(files, LocalFileSystem):
        return np.memmap(path, dtype, "r")
    copy = tempfile.TemporaryFile()
    with files.open_input_stream(path) as source:
        while block := source.read(1 << 24):
            copy.write(block)
    copy.flush()
    return np.memmap(copy, dtype, "r")


def _read_parts(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    for row in (row for batch in batches for row in batch.to_pylist()):
        docs, offsets, tokens = (_mapped(f"{folder}/{row['file']}.{kind}", dtype) for kind, dtype in
                                 (("docs", "<i8"), ("offsets", "<u8"), ("tokens", row["id_type"])))
        bounds = offsets.astype("i8")
        first = 0
        while first < len(docs):  # about a million ids at a time, and one document at least
            last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + (1 << 20), "right")) - 1)
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(docs[first:last], mask=docs[first:last] == NO_ID),
                "start": row["base"] + bounds[first:last],
                "ids": [tokens[a:b].astype("<u4").tobytes() for a, b in zip(bounds[first:last], bounds[first + 1:last + 1])],
            })
            first = last


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of `write_token_files`: doc_id, start (ids of all documents before it in the corpus)
    and ids (binary: little-endian unsigned 32-bit integers, the end id last)."""
    index = spark.read.parquet(f"{folder}/index").filter(F.col("n_docs") > 0)
    # One row per partition, so the single window partition stays small.
    before = F.sum("n_tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    based = index.select("part", "file", "id_type", F.coalesce(before, F.lit(0)).alias("base"))
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (based.repartition(n, "part")
            .mapInArrow(partial(_read_parts, folder=folder), "doc_id long, start long, ids binary"))
