"""Connected components over a link graph, by minimum labels.

First every task joins what its own edges join, which leaves at most one edge for each of its nodes. A
small graph is finished then. The others go on in rounds over all tasks.

Each round gives every node the smallest label among itself and its neighbours, offers that label
to the node's previous label as well, and then lets every node take over its label's own label.
The last two steps move labels over ever longer distances, so a long chain of nodes needs a number
of rounds near the logarithm of its length. Labels are checkpointed to the shared checkpoint folder
every round, which keeps the plan short and lets a lost executor recompute from the last checkpoint.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payaudit.sources.workspace import shared_dir

# A small graph is worked on in few tasks, one for so many edges.
_EDGES_PER_TASK = 100_000


def smallest_reached(a: np.ndarray, b: np.ndarray, nodes: int) -> np.ndarray:
    """For each of the nodes 0, 1, ... the smallest one that the edges (a, b) lead to, itself included."""
    label, before = np.arange(nodes), None
    while before is None or (label != before).any():
        before = label.copy()
        for one, other in ((a, b), (b, a)):
            np.minimum.at(label, one, before[other])
            np.minimum.at(label, before[one], before[other])
        label = label[label]
    return label


def _joined_within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each node of a task's edges with the smallest that they lead to, worked out for so many edges at a time."""
    def joined(lot: list[pa.RecordBatch]) -> pa.RecordBatch:
        a, b = (np.concatenate([batch.column(side).to_numpy() for batch in lot]) for side in "ab")
        nodes, place = np.unique(np.concatenate([a, b]), return_inverse=True)
        return pa.RecordBatch.from_pydict({"node": nodes, "label": nodes[smallest_reached(place[:len(a)], place[len(a):], len(nodes))]})

    lot: list[pa.RecordBatch] = []
    for batch in batches:
        if lot and sum(map(len, lot)) + len(batch) > _EDGES_PER_TASK:
            yield joined(lot)
            lot = []
        lot.append(batch)
    if lot:
        yield joined(lot)


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Label every node of an undirected graph with the smallest node id of its component.

    Columns: node, component. Nodes are long ids; self-loops, repeated edges and edges with a NULL
    end are harmless and add no node. Rounds run until no label changes.
    """
    shared_dir(edges.sparkSession)
    given = (edges.select(F.col(src).cast("long").alias("a"), F.col(dst).cast("long").alias("b"))
             .filter(F.col("a") != F.col("b")).checkpoint())
    count = given.count()
    joined = given.coalesce(count // _EDGES_PER_TASK + 1).mapInArrow(_joined_within, "node long, label long")
    if count <= _EDGES_PER_TASK:
        return joined.withColumnRenamed("label", "component").checkpoint()
    one_way = joined.filter("node != label").toDF("a", "b")
    both = one_way.unionByName(one_way.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    tasks = both.count() // _EDGES_PER_TASK + 1
    labels = both.coalesce(tasks).groupBy("a").agg(F.least("a", F.min("b")).alias("label")).withColumnRenamed("a", "node").coalesce(tasks).checkpoint()
    total = None
    # Labels only ever fall, so an unchanged sum means that none changed.
    while (now := labels.agg(F.sum(F.col("label").cast("decimal(38,0)"))).first()[0]) != total:
        total = now
        offers = (both.join(labels.withColumnRenamed("node", "b"), "b").coalesce(tasks)
                  .groupBy(F.col("a").alias("node")).agg(F.min("label").alias("offer")))
        met = labels.join(offers, "node")
        lowered = (met.select("node", F.least("label", "offer").alias("label"))
                   .unionByName(met.filter(F.col("offer") < F.col("label"))
                                .select(F.col("label").alias("node"), F.col("offer").alias("label"))).coalesce(tasks)
                   .groupBy("node").agg(F.min("label").alias("label")))
        hops = lowered.select(F.col("node").alias("label"), F.col("label").alias("hop"))
        labels = lowered.join(hops, "label").select("node", F.least("label", "hop").alias("label")).coalesce(tasks).checkpoint()
    return labels.withColumnRenamed("label", "component")
