"""How the word use of sources differs within each language.

Each source of a language has a smoothed share for every term, and sources are compared by a chi-square
distance between their shares. It depends only on how often a term occurs in the one source and in the
other. So each source keeps, for each number of occurrences, the set of terms that occur so often, as
bits. Two such sets joined by AND give the terms with that pair of counts, and their number times the
distance of the pair is what they add. Terms that a source lacks are the complement of all its sets.

Terms of similar frequency are numbered next to each other, so most sets fill few words of 64 bits.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payaudit.sources.workspace import shared_dir

# Terms are runs of letters: A-Z, a-z and everything outside ASCII. All other characters part them.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
# Counts that a task holds before it passes them on, some 100 MB.
HELD = 300_000
# Words of 64 terms that one task compares at once.
CHUNK_WORDS = 128
# Pairs of sets that it joins in one step.
STEP = 1_000_000
# Totals of at most so many sources, a few MB, are sent to every task.
MOST_BROADCAST = 50_000
SHARES = 1_000_000_000


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each term occurs in each source, and in how many documents, summed within the task.

    Every lang and source gives a row without term as well, so that those without terms are known.
    """
    counts, holders = defaultdict(Counter), defaultdict(Counter)
    held = 0

    def summed() -> pa.RecordBatch:
        rows = [(*group, None, 0, 0) for group in counts]
        rows += [(*group, term.decode(), n, holders[group][term]) for group, terms in counts.items() for term, n in terms.items()]
        counts.clear()
        holders.clear()
        return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), [pa.string()] * 3 + [pa.int64()] * 2)],
                                          ["lang", "source", "term", "n", "docs"])

    for batch in batches:
        for lang, source, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "source", "text"))):
            terms = (text or "").encode().translate(_LETTERS).split()
            own = counts[lang, source]
            held -= len(own)
            own.update(terms)
            held += len(own)
            holders[lang, source].update(set(terms))
            if held >= HELD:
                yield summed()
                held = 0
    if counts:
        yield summed()


def share(count: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term in parts of 1,000,000,000, at least 1."""
    wide = lambda c: c.cast("decimal(19,0)")
    return F.call_function("div", F.lit(SHARES).cast("decimal(10,0)") * wide(count + 1), wide(total + terms)) + 1


def _chunk_values(rows: pd.DataFrame) -> pd.DataFrame:
    """Summed distances between all sources of a language over the terms of one chunk."""
    names, source = np.unique(rows["source"], return_inverse=True)
    known = rows["word"].to_numpy() >= 0
    absent = np.zeros(len(names), "i8")
    absent[source[~known]] = rows["p"][~known]
    source, word, p, bits = source[known], *(rows[c].to_numpy("i8")[known] for c in ("word", "p", "bits"))
    words, word = np.unique(word, return_inverse=True)
    # What a source lacks of each word is a set too: all terms of the word less its own.
    own = np.zeros((len(names), len(words)), "u8")
    np.bitwise_or.at(own, (source, word), bits.view("u8"))
    lacks = np.bitwise_or.reduce(own, axis=0) & ~own
    of, at = np.nonzero(lacks)
    source, word, p, bits = np.append(source, of), np.append(word, at), np.append(p, absent[of]), np.append(bits.view("u8"), lacks[of, at])
    order = np.argsort(word, kind="stable")
    source, word, p, bits = source[order], word[order], p[order], bits[order]
    size = np.bincount(word, minlength=len(words))
    first = np.cumsum(size) - size
    value = np.zeros((len(names), len(names)), "i8")
    for part in np.array_split(np.arange(len(word)), size[word].sum() // STEP + 1):
        times = size[word[part]]
        left = np.repeat(part, times)  # each set with every set of the same word
        right = np.arange(len(left)) + np.repeat(first[word[part]] - np.cumsum(times) + times, times)
        joint = np.bitwise_count(bits[left] & bits[right]).astype("i8")
        left, right, joint = left[joint > 0], right[joint > 0], joint[joint > 0]
        np.add.at(value, (source[left], source[right]), joint * ((p[left] - p[right]) ** 2 // p[right]))
    a, b = np.nonzero(~np.eye(len(names), dtype=bool))
    return pd.DataFrame({"lang": rows["lang"].iloc[0], "source": names[a], "item": names[b], "value": value[a, b]})


def _ranked(rows: DataFrame) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.withColumn("rank", F.row_number().over(order))


def source_divergence(docs: DataFrame, fewest_docs: int = 3, top: int = 200) -> DataFrame:
    """Distances between the sources of each language, and the terms that set each source apart.

    Terms are lower-cased (A-Z only) runs of letters; a language keeps those in at least `fewest_docs` of
    its documents. p = 1 + floor(10^9 * (count + 1) / (N + V)) is a term's share where it occurs `count`
    times, with N occurrences of V terms in all. A distance is floor((p - q)^2 / q). Columns:

    - lang, source; part `pair`: item is another source of the language, q its share, and value the distance
      summed over all V terms; part `term`: item is a term that the source uses more than the language as a
      whole, q the language's share, and value the distance, of which the `top` largest are returned;
    - rank: from 1 within lang, source and part, by falling value, then by item.

    NULL texts, languages and sources are read as empty. A language without terms has distances of 0, and one with a
    single source has no pairs. Each row is a document, repeated ones too. An empty table gives no rows; other columns are ignored.
    """
    shared_dir(docs.sparkSession)
    plain = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")]
    counted = docs.select(plain).mapInArrow(_counts, "lang string, source string, term string, n long, docs long")
    # Tasks have summed their counts, so the rows move once, to where all sources of a term meet.
    by_term = (counted.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
               .groupBy("lang", "term").agg(F.sum("n").alias("all_n"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("uses"))
               .filter(F.col("term").isNull() | (F.col("docs") >= fewest_docs)))
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    terms = (by_term.repartitionByRange(n, "lang", F.desc("all_n"), "term").sortWithinPartitions("lang", F.desc("all_n"), "term")
             .withColumn("id", F.monotonically_increasing_id()).checkpoint())
    kept = terms.filter("term is not null")
    uses = kept.select("lang", "term", "id", "all_n", F.inline("uses"))

    # Totals of every language and source, also of those without terms.
    totals = kept.groupBy("lang").agg(F.sum("all_n").alias("all_total"), F.count(F.lit(1)).alias("n_terms"))
    groups = (terms.filter("term is null").select("lang", F.inline("uses")).select("lang", "source")
              .join(uses.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left").join(totals, "lang", "left")
              .select("lang", "source", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("total", "n_terms", "all_total")])
              .checkpoint())
    few = F.broadcast(groups) if groups.count() <= MOST_BROADCAST else groups
    shares = uses.join(few, ["lang", "source"]).withColumn("p", share(F.col("n"), F.col("total"), F.col("n_terms")))
    q = share(F.col("all_n"), F.col("all_total"), F.col("n_terms"))
    apart = shares.withColumn("q", q).filter("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                                              F.expr("(p - q) * (p - q) div q").alias("value"))

    word = F.shiftright("id", 6)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("id").bitwiseAND(63).cast("int"))
    levels = (shares.groupBy("lang", "source", "n", "p", word.alias("word")).agg(F.bit_or(bit).alias("bits"))
              .select("lang", "source", F.floor(F.col("word") / CHUNK_WORDS).alias("chunk"), "word", "p", "bits"))
    # Every chunk also gets each source's share for terms that it lacks, as word -1: NULLs would turn the column of
    # bits into floats, which hold only 53 of them. A language without terms has one empty chunk.
    chunks = kept.select("lang", F.floor(word / CHUNK_WORDS).alias("chunk")).distinct()
    lacking = groups.join(chunks, "lang", "left").select(
        "lang", "source", F.coalesce("chunk", F.lit(-1)).alias("chunk"), F.lit(-1).cast("long").alias("word"),
        F.when(F.col("n_terms") > 0, share(F.lit(0), F.col("total"), F.col("n_terms"))).otherwise(1).alias("p"), F.lit(0).cast("long").alias("bits"))
    pairs = (levels.unionByName(lacking).groupBy("lang", "chunk").applyInPandas(_chunk_values, "lang string, source string, item string, value long")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
             .select("lang", "source", F.lit("pair").alias("part"), "item", "value"))
    return _ranked(pairs).unionByName(_ranked(apart).filter(F.col("rank") <= top))
