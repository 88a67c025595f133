"""Ready-to-run corpus jobs: each reads its table under a folder and returns its result.

The folder holds `documents` (doc_id, text, lang, source), `labels` (doc_id, quality, toxic), `embeddings`
(vec_id, embedding) and `conversations` (conv_id, turn, role, text) as Parquet. Vocabulary files are read from the folder
that the environment variable TOKENIZER_DIR names, unless a path is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payaudit.llm.chat import rotate_perspectives
from payaudit.llm.filter_audit import filter_orders
from payaudit.llm.licences import find_licences
from payaudit.llm.line_dedup import deduplicate_lines
from payaudit.llm.mixing import mix_totals
from payaudit.llm.near_duplicates import near_duplicates
from payaudit.llm.neighbours import nearest_neighbours
from payaudit.llm.packing import pack_documents
from payaudit.llm.quality import judge_quality
from payaudit.llm.residual_packing import pack_whole_documents
from payaudit.llm.source_divergence import source_divergence
from payaudit.llm.token_counts import count_tokens
from payaudit.llm.token_files import read_token_files, write_token_files
from payaudit.sources.workspace import new_table_dir


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _read(spark: SparkSession, path: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{path}/{table}.parquet")


def document_token_counts(spark: SparkSession, path: str, model_file: str | None = None) -> DataFrame:
    """Unigram token count of every document."""
    return count_tokens(_read(spark, path, "documents"), model_file or vocabulary("piece_bpe_32k.model"))


def document_token_files(spark: SparkSession, path: str, tokenizer_file: str | None = None, end_id: int = 1) -> DataFrame:
    """Write all documents as token files and read them back: where each document starts, its length and checksum."""
    folder = new_table_dir(spark, "token-files")
    write_token_files(_read(spark, path, "documents"), folder, tokenizer_file or vocabulary("word_bpe_49k.json"), end_id)
    return read_token_files(spark, folder).select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                                                  F.crc32("ids").alias("ids_crc32"))


def near_duplicate_documents(spark: SparkSession, path: str) -> DataFrame:
    """Groups of near-duplicate documents, with one document of each marked to stay."""
    return near_duplicates(_read(spark, path, "documents"))


def documents_without_shared_lines(spark: SparkSession, path: str) -> DataFrame:
    """What dropping shared lines leaves of each document: line counts and a checksum of the text."""
    cleaned = deduplicate_lines(_read(spark, path, "documents"), counts=True)
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def chat_perspectives(spark: SparkSession, path: str) -> DataFrame:
    """Every dialogue as a training text from each speaker's point of view."""
    return rotate_perspectives(_read(spark, path, "conversations"))


def document_quality(spark: SparkSession, path: str) -> DataFrame:
    """Text features of every document and whether they lie within the limits of its language and source."""
    return judge_quality(_read(spark, path, "documents"))


def embedding_neighbours(spark: SparkSession, path: str, every: int = 20) -> DataFrame:
    """The 20 nearest vectors to each vector whose id is divisible by `every`."""
    vectors = _read(spark, path, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % every == 0))


def packed_documents(spark: SparkSession, path: str, tokenizer_file: str | None = None, end_id: int = 2) -> DataFrame:
    """Places of all documents' tokens in training sequences of 4096."""
    return pack_documents(_read(spark, path, "documents"), tokenizer_file or vocabulary("word_bpe_49k.json"), end_id)


def source_mix(spark: SparkSession, path: str) -> DataFrame:
    """How much of each document a mix of sources at target weights takes."""
    return mix_totals(_read(spark, path, "documents"))


def document_licences(spark: SparkSession, path: str) -> DataFrame:
    """Licences that each document's text grants."""
    return find_licences(_read(spark, path, "documents"))


def filter_interactions(spark: SparkSession, path: str) -> DataFrame:
    """What five text filters remove from each language, in every order of applying them."""
    return filter_orders(_read(spark, path, "documents"), _read(spark, path, "labels"))


def source_word_use(spark: SparkSession, path: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the words that set them apart."""
    return source_divergence(_read(spark, path, "documents"))


def packed_whole_documents(spark: SparkSession, path: str, tokenizer_file: str | None = None, end_id: int = 0) -> DataFrame:
    """Places of all documents in as few sequences of 2048 tokens as best fit finds, none cut but the longer ones."""
    return pack_whole_documents(_read(spark, path, "documents"), tokenizer_file or vocabulary("word_bpe_49k.json"), end_id)
