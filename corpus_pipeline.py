"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept. Its result is stored below the cluster's
shared checkpoint folder and read back, so a failure repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payaudit.llm.jobs import vocabulary
from payaudit.llm.line_dedup import deduplicate_lines
from payaudit.llm.mixing import mix_documents
from payaudit.llm.near_duplicates import near_duplicates
from payaudit.llm.packing import pack_documents
from payaudit.llm.quality import keep_good_documents
from payaudit.sources.workspace import new_table_dir


def _measured(docs: DataFrame) -> DataFrame:
    """Bring n_chars in line with a changed text."""
    return docs.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else docs


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or far from what is usual in their language and source."""
    return keep_good_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each shared line in one document only."""
    return _measured(deduplicate_lines(docs))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return docs.join(near_duplicates(docs).filter("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out each source to its target weight."""
    return _measured(mix_documents(docs))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and place them in training sequences. Groups are small, as they hold the tokens too."""
    return pack_documents(docs, vocabulary("word_bpe_49k.json"), end_id=2, group_pieces=8_000, with_ids=True)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("source mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under `sf_dir`."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_table_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
