"""Mixing sources to target weights.

The words of each source form one stream, documents in doc_id order, which is cut into blocks of a
fixed length. A source gets as many slots in the mix as its target asks for. Each slot falls on a
random output shard, so the counts of a source over the shards are a multinomial draw and those of
all shards add up to the target. A slot takes the block that a pseudorandom permutation of the
source's block numbers gives it; beyond the last block the slots start over with another
permutation, so no block is taken twice before every block was taken once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payaudit.llm import text as T
from payaudit.sources.workspace import shared_dir

# Rounds of the permutation; each moves about half of the numbers.
_ROUNDS = 24
# Slots that one row of the slot plan stands for until the rows are spread over all tasks.
_SLOT_RUN = 4096


def permuted(number: Column, size: Column, *seed: Column) -> Column:
    """A pseudorandom permutation of 0 .. size - 1: each round swaps or keeps pairs with a drawn sum."""
    def step(x: Column, turn: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(*seed, turn), size) - x, size)
        return T.let(partner, lambda y: F.when(F.xxhash64(*seed, turn, F.greatest(x, y)).bitwiseAND(F.lit(1)) == 1, y).otherwise(x))
    return F.aggregate(F.sequence(F.lit(1), F.lit(_ROUNDS)), number.cast("long"), step)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (3, 1, 2), total: float = 1.5, most: float = 2.0) -> DataFrame:
    """Add `target` to one row per source (source, source_size).

    Sources in code point order, NULL last, take `weights` in turn and share `total` times all words
    by weight. A target stops at `most` times its source's size; what lies above is shared again among
    the others. There is one row per source, so one task can hold them all.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    ranked = sizes.withColumn("weight", weight).withColumn("top", most * F.col("source_size"))
    # The sources that stop are those with the least room for their weight.
    order = Window.orderBy(F.col("top") / F.col("weight"), F.col("source").asc_nulls_last())
    before, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everywhere = Window.partitionBy()
    share = (total * F.sum("source_size").over(everywhere) - F.coalesce(F.sum("top").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    stops = F.col("top") <= F.col("share") * F.col("weight")
    level = F.max(F.when(~F.col("stops"), F.col("share"))).over(everywhere)
    return (ranked.withColumn("share", share).withColumn("stops", stops).withColumn("level", level)
            .select("source", "source_size", F.when(F.col("stops"), F.col("top")).otherwise(F.col("level") * F.col("weight")).alias("target")))


def _placed(docs: DataFrame) -> DataFrame:
    """Add `first`: the words of the source before each document, by prefix sums over partitions."""
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = docs.repartitionByRange(n, "source", "doc_id", "digest").withColumn("part", F.spark_partition_id()).checkpoint()
    parts = ranged.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = parts.select(F.col("source").alias("of"), F.col("part").alias("in_part"), F.coalesce(F.sum("part_size").over(earlier), F.lit(0)).alias("base"))
    within = Window.partitionBy("part", "source").orderBy("doc_id", "digest").rowsBetween(Window.unboundedPreceding, -1)
    return (ranged.withColumn("inside", F.coalesce(F.sum("size").over(within), F.lit(0)))
            .join(bases, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("in_part")))
            .select(*docs.columns, (F.col("base") + F.col("inside")).alias("first")))


def taken_parts(docs: DataFrame, block: int = 128, shard_slots: int = 8192, seed: int = 7, **shares) -> tuple[DataFrame, DataFrame]:
    """The sources with their targets, and the parts of documents that the mix takes.

    `docs` has doc_id, source, digest (together unique) and size in words. A part has the same three,
    begin and length (words of the document), pass (0 the first time that a source's blocks are gone
    through, then 1 and so on) and the output shard. `shares` go to `source_targets`.
    """
    placed = _placed(docs).checkpoint()
    sources = source_targets(placed.groupBy("source").agg(F.sum("size").alias("source_size")), **shares).checkpoint()
    # A source's last block may be short, so slots are counted by its mean block.
    plan = (sources.filter("source_size > 0").withColumn("blocks", F.ceil(F.col("source_size") / block))
            .withColumn("slots", F.round(F.col("target") / F.col("source_size") * F.col("blocks")).cast("long")).filter("slots > 0"))
    shards = F.greatest(F.lit(1), F.ceil(F.sum("slots").over(Window.partitionBy()) / shard_slots))
    runs = plan.withColumn("shards", shards).withColumn(
        "run", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("slots") - 1) / _SLOT_RUN))))
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    last = F.least((F.col("run") + 1) * _SLOT_RUN, F.col("slots")) - 1
    slots = runs.repartition(n, "source", "run").withColumn("slot", F.explode(F.sequence(F.col("run") * _SLOT_RUN, last)))
    turn = F.floor(F.col("slot") / F.col("blocks"))
    taken = slots.select(F.col("source").alias("of"), turn.alias("pass"),
                         permuted(F.col("slot") % F.col("blocks"), F.col("blocks"), F.lit(seed), F.col("source"), turn).alias("at"),
                         F.pmod(F.xxhash64(F.lit(seed), "source", "slot"), F.col("shards")).alias("shard"))
    first_block, last_block = F.floor(F.col("first") / block), F.floor((F.col("first") + F.col("size") - 1) / block)
    begin = F.greatest(F.lit(0), F.col("index") * block - F.col("first"))
    end = F.least(F.col("size"), (F.col("index") + 1) * block - F.col("first"))
    cut = (placed.filter("size > 0").withColumn("index", F.explode(F.sequence(first_block, last_block)))
           .select("doc_id", "source", "digest", "index", begin.alias("begin"), (end - begin).alias("length")))
    # Few rows of the plan become many slots, which the planner cannot see and would broadcast.
    parts = (cut.join(taken.hint("merge"), F.col("source").eqNullSafe(F.col("of")) & (F.col("index") == F.col("at")))
             .select("doc_id", "source", "digest", "begin", "length", "pass", "shard"))
    return sources, parts


def _sized(docs: DataFrame) -> DataFrame:
    shared_dir(docs.sparkSession)
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", F.xxhash64("text").alias("digest"),
                        F.size(T.words(F.col("text"))).cast("long").alias("size"))
            .distinct().checkpoint())


def _same_document(left: str, right: str) -> Column:
    same = F.lit(True)
    for c in ("doc_id", "source", "digest"):
        same &= F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return same


def mix_totals(docs: DataFrame, **options) -> DataFrame:
    """How much of each document the mix takes.

    Columns: doc_id, size (words), source_size, target (of its source), taken (words, repeats counted)
    and shards (output shards that hold some of them). Texts without words, NULL ones included, have
    size 0 and are never taken; NULL sources are one source, the last. Rows with the same doc_id,
    source and text count once. Reruns agree. An empty table gives no rows; other columns are ignored.
    `options` go to `taken_parts`.
    """
    sized = _sized(docs)
    sources, parts = taken_parts(sized, **options)
    totals = parts.groupBy("doc_id", "source", "digest").agg(F.sum("length").alias("taken"), F.collect_set("shard").alias("shards"))
    return (sized.alias("d").join(totals.hint("merge").alias("t"), _same_document("d", "t"), "left")
            .join(sources.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")))
            .select("d.doc_id", "d.size", "s.source_size", "s.target", F.coalesce("t.taken", F.lit(0)).alias("taken"),
                    F.coalesce("t.shards", F.array().cast("array<long>")).alias("shards")))


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix as documents, with the columns of `docs`.

    A document gives one row for each pass over its source that takes any of it: its text as it is when
    taken whole, else the taken words in order, each with the white space after it. Edge cases are as
    in `mix_totals`, to which `options` go as well.
    """
    _, parts = taken_parts(_sized(docs), **options)
    chosen = (parts.groupBy("doc_id", "source", "digest", "pass")
              .agg(F.sum("length").alias("length"), F.sort_array(F.collect_list(F.struct("begin", "length"))).alias("parts")))
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "source", "text",
                       F.xxhash64("text").alias("digest"))
    copy = F.row_number().over(Window.partitionBy("doc_id", "source", "digest").orderBy(F.lit(0)))
    rows = rows.withColumn("copy", copy).filter("copy = 1")
    spaced = F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"), F.lit(0))

    def cut(words: Column) -> Column:
        pieces = F.transform("parts", lambda p: F.array_join(F.slice(words, p["begin"].cast("int") + 1, p["length"].cast("int")), ""))
        return F.when(F.size(words) == F.col("c.length"), F.col("text")).otherwise(F.array_join(pieces, ""))

    return (rows.alias("d").join(chosen.hint("merge").alias("c"), _same_document("d", "c"))
            .select("row", T.let(spaced, cut).alias("text"))
            .select(*[F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns]))
