"""Approximate nearest neighbours by inner product, from a kd-tree over random projections.

An added component turns the largest inner product into the smallest distance. Vectors are projected
to a few dimensions with normally distributed factors. The squared distance of two projections,
divided by that of the vectors, then follows a chi-square distribution. That tells when to stop: a
query goes through projected points from near to far and compares the vectors themselves; once a
vector as near as its k-th best so far would, with the chosen confidence, have shown up already, it
is done.

The added component has one projection for all vectors, and so has a long query. So that neither
outweighs the rest, vectors are searched in bands of similar length, each with a largest length of
its own, to which queries are scaled; that doesn't change their order.

The upper levels of the tree are fitted on a bounded sample and split all vectors into cells, which
Spark spreads over its tasks; each cell has a tree of its own. A query first searches its own cell.
The distance found there leaves only some of the other cells to search.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payaudit.sources.workspace import shared_dir

# Dimensions of the projections; even, for the closed form of the chi-square distribution.
DIMENSIONS = 12
# The upper levels of the tree are fitted on at most so many vectors.
SAMPLE = 10_000
_LEAF = 128
_FOUND = "query_id long, vec_id long, score double"


def chi_square_quantile(share: float, freedom: int = DIMENSIONS) -> float:
    """Value below which `share` of a chi-square distribution lies, for an even number of degrees of freedom."""
    low, high = 0.0, 1000.0
    while high - low > 1e-9:
        x = (low + high) / 2
        below = 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(freedom // 2))
        low, high = (x, high) if below < share else (low, x)
    return high


def split_boxes(points: np.ndarray, largest: int) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Split points at medians into parts of at most `largest`: their row numbers, and the lower and
    upper corners of boxes that together fill the whole space."""
    parts, todo = [], [(np.arange(len(points)), np.full(points.shape[1], -np.inf), np.full(points.shape[1], np.inf))]
    while todo:
        rows, low, high = todo.pop()
        if len(rows) > largest:
            at = points[rows]
            axis = int(np.argmax(np.ptp(at, axis=0)))
            middle = np.median(at[:, axis])
            left = at[:, axis] < middle
            if left.any():  # else more than half of the points are equal there
                below, above = high.copy(), low.copy()
                below[axis] = above[axis] = middle
                todo += [(rows[left], low, below), (rows[~left], above, high)]
                continue
        parts.append((rows, low, high))
    rows, low, high = zip(*parts)
    return list(rows), np.array(low), np.array(high)


def _gaps(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance from each point to each box."""
    out = np.zeros((len(points), len(low)))
    for d in range(points.shape[1]):
        p = points[:, d, None]
        out += np.maximum(0, np.maximum(low[None, :, d] - p, p - high[None, :, d])) ** 2
    return out


class Index(NamedTuple):
    factors: np.ndarray  # of the projections; the last row is for the added component
    tops: np.ndarray  # largest squared length in each band, rising
    band: np.ndarray  # of each cell
    low: np.ndarray  # corners of the cells
    high: np.ndarray
    limit: float  # of the chi-square test

    def bands(self, vectors: np.ndarray) -> np.ndarray:
        return np.minimum(np.searchsorted(self.tops, (vectors ** 2).sum(axis=1)), len(self.tops) - 1)

    def project(self, vectors: np.ndarray, band: int) -> np.ndarray:
        added = np.sqrt(np.maximum(0, self.tops[band] - (vectors ** 2).sum(axis=1)))
        return vectors @ self.factors[:-1] + added[:, None] * self.factors[-1]

    def scales(self, queries: np.ndarray, band: int) -> np.ndarray:
        """What brings each query to the largest length of a band."""
        return np.sqrt(self.tops[band] / (queries ** 2).sum(axis=1))


def _vectors(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype("f8")


def _cells(frames: Iterator[pd.DataFrame], index: Index) -> Iterator[pd.DataFrame]:
    for rows in frames:
        if len(rows):
            vectors = _vectors(rows["embedding"])
            bands, cell = index.bands(vectors), np.zeros(len(rows), "i8")
            for band in np.unique(bands):
                own, cells = np.flatnonzero(bands == band), np.flatnonzero(index.band == band)
                for i in range(0, len(own), 1000):
                    at = index.project(vectors[own[i:i + 1000]], band)
                    cell[own[i:i + 1000]] = cells[_gaps(at, index.low[cells], index.high[cells]).argmin(axis=1)]
            yield rows.assign(cell=cell)


def _route(frames: Iterator[pd.DataFrame], index: Index) -> Iterator[pd.DataFrame]:
    """Queries with the cells to search: the nearest one of each band if nothing is known yet, else
    all others that can hold a score above `least`."""
    for queries in frames:
        for i in range(0, len(queries), 1000):
            part = queries.iloc[i:i + 1000]
            wanted, least = _vectors(part["embedding"]), part["least"].to_numpy("f8")
            for band in range(len(index.tops)):
                cells, scale = np.flatnonzero(index.band == band), index.scales(wanted, band)
                gaps = _gaps(wanted * scale[:, None] @ index.factors[:-1], index.low[cells], index.high[cells])
                home = np.arange(len(cells)) == gaps.argmin(axis=1)[:, None]
                reach = (2 * index.tops[band] - 2 * scale * least)[:, None]
                query, cell = np.nonzero(np.where(np.isnan(reach), home, ~home & (gaps <= index.limit * reach)))
                yield part.iloc[query].assign(cell=cells[cell])


def _search(rows: pd.DataFrame, queries: pd.DataFrame, index: Index, k: int) -> pd.DataFrame:
    """The `k` best rows of a cell for each query, as far as the test lets it look."""
    if not len(rows) or not len(queries):
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    vectors, ids, found = _vectors(rows["embedding"]), rows["vec_id"].to_numpy(), []
    band = index.band[rows["cell"].iloc[0]]
    at, top = index.project(vectors, band), index.tops[band]
    leaves = split_boxes(at, _LEAF)[0]
    low, high = (np.array([f(at[leaf], axis=0) for leaf in leaves]) for f in (np.min, np.max))
    leaves = [(vectors[leaf], ids[leaf]) for leaf in leaves]
    wanted = _vectors(queries["embedding"])
    scales = index.scales(wanted, band)
    gaps = _gaps(wanted * scales[:, None] @ index.factors[:-1], low, high)
    for query_id, query, scale, least, gap in zip(queries["query_id"], wanted, scales, queries["least"].fillna(-np.inf), gaps):
        reach = 2 * top - 2 * scale * least
        scores, near = np.empty(0), np.empty(0, "i8")
        for leaf in np.argsort(gap):
            if gap[leaf] > index.limit * reach:
                break
            other = leaves[leaf][1] != query_id
            # Each row's sum is made alike, so equal vectors have equal scores.
            scores = np.concatenate([scores, np.einsum("ij,j->i", leaves[leaf][0], query)[other]])
            near = np.concatenate([near, leaves[leaf][1][other]])
            if len(scores) > k:
                best = np.lexsort((near, -scores))[:k]
                scores, near = scores[best], near[best]
            if len(scores) == k:
                reach = min(reach, 2 * top - 2 * scale * scores.min())
        found.append(pd.DataFrame({"query_id": query_id, "vec_id": near, "score": scores}))
    return pd.concat(found)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, confidence: float = 0.6,
                       cell_rows: int = 10_000, block_queries: int = 5_000, seed: int = 7) -> DataFrame:
    """The `k` vectors with the largest inner product for each query, as far as they are found.

    Both tables have vec_id and embedding. Columns: query_id, rank (from 1), vec_id and score, the
    inner product in double precision; equal scores are ranked by vec_id. A query never finds its own
    vec_id. NULL and zero vectors, and those with NULL or non-finite components or another number of
    components than most, take no part, nor do rows without vec_id. Repeated rows count once. Empty
    tables give no rows; other columns are ignored. `cell_rows` and `block_queries` bound what a task
    compares at once.
    """
    spark = vectors.sparkSession
    shared_dir(spark)
    sound = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) & F.exists("embedding", lambda x: x != 0)
    usable = lambda df: (df.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
                         .filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & sound).dropDuplicates(["vec_id"]))
    square = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    stored = usable(vectors)
    sizes = stored.groupBy(F.size("embedding").alias("size")).agg(F.count(F.lit(1)).alias("n"), F.max(square).alias("top"),
                                                             F.collect_set(F.floor(F.log2(square))).alias("octaves"))
    most = sizes.orderBy(F.desc("n"), "size").first()
    if most is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    # Of equal vectors, only the first k + 1 can be among the k nearest.
    copy = F.row_number().over(Window.partitionBy(F.xxhash64("embedding"), F.xxhash64(F.lit(1), "embedding")).orderBy("vec_id"))
    stored = stored.filter(F.size("embedding") == most["size"]).withColumn("copy", copy).filter(F.col("copy") <= k + 1).drop("copy")
    asked = usable(queries).filter(F.size("embedding") == most["size"]).withColumnRenamed("vec_id", "query_id")

    factors = np.random.default_rng(seed).standard_normal((most["size"] + 1, DIMENSIONS))
    # Bands end at the largest squared length and at a quarter, a sixteenth ... of it, as far as vectors can be there.
    steps = {int(max(0, np.floor((np.log2(most["top"]) - edge) / 2))) for octave in most["octaves"] for edge in (octave, octave + 1)}
    tops = most["top"] / 4.0 ** np.array(sorted(steps, reverse=True))
    index = Index(factors, tops, np.empty(0), np.empty(0), np.empty(0), chi_square_quantile(confidence))
    sample = _vectors(stored.orderBy(F.xxhash64(F.lit(seed), "vec_id")).limit(SAMPLE).toPandas()["embedding"])
    largest, bands, boxes = max(1, -(-len(sample) // -(-most["n"] // cell_rows))), index.bands(sample), []
    for band in range(len(tops)):
        boxes.append(split_boxes(index.project(sample[bands == band], band), largest)[1:])
    low, high = map(np.concatenate, zip(*boxes))
    index = index._replace(band=np.repeat(np.arange(len(tops)), [len(b[0]) for b in boxes]), low=low, high=high)

    kind = vectors.schema["embedding"].dataType.simpleString()
    stored = stored.mapInPandas(partial(_cells, index=index), f"vec_id long, embedding {kind}, cell long").checkpoint()
    blocks = max(1, -(-asked.count() // block_queries))

    def search(waiting: DataFrame) -> DataFrame:
        routed = (waiting.mapInPandas(partial(_route, index=index), f"query_id long, embedding {kind}, least double, cell long")
                  .withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks))).checkpoint())
        searched = routed.select(F.col("cell").alias("in"), F.col("block").alias("part")).distinct()
        rows = stored.join(searched, F.col("cell") == F.col("in"))
        return (rows.groupBy("cell", "part").cogroup(routed.groupBy("cell", "block"))
                .applyInPandas(lambda r, q: _search(r, q, index, k), _FOUND).checkpoint())

    first = search(asked.withColumn("least", F.lit(None).cast("double")))
    least = first.groupBy("query_id").agg(F.get(F.sort_array(F.collect_list("score"), asc=False), F.lit(k - 1)).alias("least"))
    second = search(asked.join(least, "query_id", "left").select("query_id", "embedding", F.coalesce("least", F.lit(float("-inf"))).alias("least")))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return first.unionByName(second).withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
