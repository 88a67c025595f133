"""Dropping lines that many documents share, such as menus and legal notices.

Lines are compared by a normalised key, of which only a 128-bit hash is shuffled. Documents per key
are counted with partial aggregation, so a line that a third of all documents hold costs one row per
task. The positions to drop then meet their documents, which are put together again without them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payaudit.llm import text as T
from payaudit.sources.workspace import shared_dir

# Stands for a NULL doc_id, as a document before all others.
_NO_ID = -(1 << 63)


def deduplicate_lines(docs: DataFrame, shortest: int = 10, counts: bool = False) -> DataFrame:
    """Drop each line found in two or more documents from all but the smallest doc_id that holds it.

    Lines count as equal by their key: white space stripped at both ends, A-Z lower-cased. Keys of
    fewer than `shortest` characters always stay. Lines that stay keep their order and their text.

    Returns the rows of `docs` with the new text, or with `counts` the columns doc_id, text, n_lines
    (before dropping) and n_dropped. NULL and empty texts have one empty line and become empty. Rows
    that share a doc_id count as one document, and so do those without one. An empty table stays empty.
    """
    shared_dir(docs.sparkSession)
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc"),
                       F.col("text"), F.xxhash64("text").alias("version"))
    key = T.lower_ascii(F.btrim("line", F.lit(T.SPACES)))
    keyed = (rows.select("doc", "version", F.posexplode(T.lines(F.col("text"))).alias("position", "line"))
             .select("doc", "version", "position", key.alias("key")).filter(F.char_length("key") >= shortest)
             .select("doc", "version", "position", F.xxhash64("key").alias("hash"), F.xxhash64(F.lit(1), "key").alias("hash2")))
    shared = (keyed.groupBy("hash", "hash2").agg(F.min("doc").alias("keeper"), F.max("doc").alias("last"))
              .filter("keeper != last").drop("last").checkpoint())  # stored, so that Spark can split a frequent line's rows in the join
    drops = (keyed.join(shared, ["hash", "hash2"]).filter("doc != keeper")
             .groupBy("doc", "version").agg(F.collect_set("position").alias("drops")))

    def without_drops(all_lines):
        stay = F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), F.col("drops"))
        return F.array_join(F.transform(stay, lambda i: F.get(all_lines, i)), "\n")

    text = F.coalesce("text", F.lit(""))
    met = (rows.join(drops, ["doc", "version"], "left")
           .select("row", "drops", F.size(T.lines(F.col("text"))).cast("long").alias("n_lines"),
                   F.when(F.col("drops").isNull(), text).otherwise(T.let(T.lines(F.col("text")), without_drops)).alias("text")))
    if counts:
        return met.select("row.doc_id", "text", "n_lines", F.coalesce(F.size("drops"), F.lit(0)).cast("long").alias("n_dropped"))
    return met.select(*[F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])
