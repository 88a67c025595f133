"""Quality rules whose limits follow each language and source.

Fixed limits fit one kind of text and reject another, such as code or poetry. Here every language
and source has quantile sketches of its documents' features. Sketches merge, so those of a language
come from its sources' without another look at the documents, and a source with few documents uses
its language's. A document far outside the usual range of its kind is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payaudit.llm import text as T
from payaudit.sources.workspace import shared_dir

# A window's position sits in the low bits of its sort key, below the high bits of its hash.
_POSITION = (1 << 28) - 1

# Features, and how far above the upper quartile a value may always lie.
FEATURES = {"symbols_per_word": 0.15, "repeated_words": 0.3, "repeated_lines": 0.03, "word_length": 3.0}

# Limits of at most so many languages and sources, a few MB, are sent to every task.
MOST_BROADCAST = 20_000


def _repeat_words(words: Column) -> Column:
    """Words that lie in three-word windows found twice or more."""
    def windows(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))

    def covered(hashes: Column) -> Column:
        keys = F.sort_array(F.transform(hashes, lambda h, i: h.bitwiseAND(F.lit(~_POSITION)).bitwiseOR(i.cast("long"))))

        def hash_at(sorted_keys: Column, k: Column) -> Column:
            return F.get(hashes, F.get(sorted_keys, k).bitwiseAND(F.lit(_POSITION)).cast("int"))

        def repeated(s: Column) -> Column:
            again = F.filter(s, lambda x, k: F.coalesce(hash_at(s, k) == hash_at(s, k - 1), F.lit(False))
                             | F.coalesce(hash_at(s, k) == hash_at(s, k + 1), F.lit(False)))
            return F.sort_array(F.transform(again, lambda x: x.bitwiseAND(F.lit(_POSITION))))

        start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).cast("long").alias("last"))
        step = lambda at, p: F.struct((at["n"] + F.least(F.lit(3), p - at["last"])).alias("n"), p.alias("last"))
        found = F.aggregate(T.let(keys, repeated), start, step, lambda at: at["n"])
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(found)

    return F.when(F.size(words) < 4, F.lit(0).cast("long")).otherwise(T.let(windows(words), covered))


def text_counts(text: Column) -> Column:
    """Struct of n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of a text; zeros for NULL."""
    text = F.coalesce(text, F.lit(""))
    spoken = F.filter(T.lines(text), lambda line: F.btrim(line, F.lit(T.SPACES)) != "")
    counts = {
        "word_chars": F.char_length(F.translate(text, T.SPACES, "")),
        "n_symbols": F.char_length(text) - F.char_length(F.translate(text, "#*$%&|<>", "")),
        "n_dup_lines": T.let(spoken, lambda s: F.size(s) - F.size(F.array_distinct(s))),
    }
    return T.let(T.words(text), lambda w: F.struct(F.size(w).cast("long").alias("n_words"),
                                                   *[c.cast("long").alias(n) for n, c in counts.items()],
                                                   _repeat_words(w).alias("n_repeat_words")))


def _features(n: Column) -> dict[str, Column]:
    return {"symbols_per_word": n["n_symbols"] / n["n_words"], "repeated_words": n["n_repeat_words"] / n["n_words"],
            "repeated_lines": n["n_dup_lines"] / n["n_words"], "word_length": n["word_chars"] / n["n_words"]}


def adaptive_limits(counted: DataFrame, spread: float = 4.0, enough: int = 200) -> DataFrame:
    """Upper limits for each lang and source (of_lang, of_source, limits), from rows with lang, source and the struct `counts`.

    A limit lies `spread` times the distance of the quartiles above the upper one, and at least the
    feature's allowance in FEATURES. A source with fewer than `enough` documents in a language has the
    limits of that language.
    """
    sketched = (counted.filter("counts.n_words > 0").groupBy("lang", "source")
                .agg(F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(v).alias(f) for f, v in _features(F.col("counts")).items()]))
    merged = sketched.groupBy("lang").agg(*[F.kll_merge_agg_double(f).alias(f"all_{f}") for f in FEATURES])
    both = sketched.alias("s").join(merged.alias("m"), F.col("s.lang").eqNullSafe(F.col("m.lang")))

    def limit(feature: str, allowance: float) -> Column:
        used = F.when(F.col("n") >= enough, F.col(feature)).otherwise(F.col(f"all_{feature}"))
        low, high = (F.kll_sketch_get_quantile_double(used, F.lit(q)) for q in (0.25, 0.75))
        return (high + F.greatest(spread * (high - low), F.lit(allowance))).alias(feature)

    return both.select(F.col("s.lang").alias("of_lang"), F.col("s.source").alias("of_source"), F.struct(*[limit(f, a) for f, a in FEATURES.items()]).alias("limits"))


def _base_failed(n: Column, fewest_words: int, most_repeated: int) -> Column:
    return (n["n_words"] < fewest_words) | (100 * n["n_repeat_words"] > most_repeated * n["n_words"])


def _usual(n: Column) -> Column:
    """Whether all features lie within the limits joined to the row."""
    within = F.lit(True)
    for feature, value in _features(n).items():
        within &= value <= F.col("limits")[feature]
    return F.coalesce(within, F.lit(True))


def _with_limits(rows: DataFrame, counted: DataFrame, fewest_words: int, most_repeated: int) -> DataFrame:
    """Join the limits for a row's lang and source, taken from the rows of `counted` that pass the fixed rules."""
    limits = adaptive_limits(counted.filter(~_base_failed(F.col("counts"), fewest_words, most_repeated))).checkpoint()
    if limits.count() <= MOST_BROADCAST:
        limits = F.broadcast(limits)
    return rows.join(limits, F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source")), "left")


def judge_quality(docs: DataFrame, fewest_words: int = 50, most_repeated: int = 50) -> DataFrame:
    """Count each text's features and decide whether to keep it.

    One row per row of `docs`: doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed (fewer than `fewest_words` words, or over `most_repeated` % of them in repeated
    windows) and kept: not base_failed, and no feature above its limit for this language and source.
    NULL and empty texts have no words and fail; NULL languages and sources are groups of their own.
    Repeated rows are judged alike; an empty table gives no rows; other columns are ignored.
    """
    shared_dir(docs.sparkSession)
    counted = docs.select("doc_id", "lang", "source", text_counts(F.col("text")).alias("counts")).checkpoint()
    failed = _base_failed(F.col("counts"), fewest_words, most_repeated)
    return (_with_limits(counted, counted, fewest_words, most_repeated)
            .select("doc_id", "counts.*", failed.alias("base_failed"), (~failed & _usual(F.col("counts"))).alias("kept")))


def keep_good_documents(docs: DataFrame, fewest_words: int = 50, most_repeated: int = 50) -> DataFrame:
    """The rows of `docs` that `judge_quality` keeps, as they are. Texts are counted again rather than stored or shuffled."""
    shared_dir(docs.sparkSession)
    counted = docs.select("lang", "source", text_counts(F.col("text")).alias("counts")).checkpoint()
    rows = docs.select(F.struct(*docs.columns).alias("row"), "lang", "source", "text")
    good = T.let(text_counts(F.col("text")), lambda n: ~_base_failed(n, fewest_words, most_repeated) & _usual(n))
    return _with_limits(rows, counted, fewest_words, most_repeated).filter(good).select("row.*")
