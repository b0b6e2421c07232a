"""Connected components of large graphs, without collecting a component anywhere."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

from eventide.llm.storage import stored


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As few links as keep the same components: each node with the least node it reaches.

    ``a`` and ``b`` hold the two ends of the links found in one task. Labels
    are lowered along the links, and then along themselves, until none changes.
    """
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[:len(a)], ends[len(a):]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, label[left], low)
        np.minimum.at(new, label[right], low)
        new = np.minimum(new, new[label])
        while (jumped := new[new]).tolist() != new.tolist():
            new = jumped
        if np.array_equal(new, label):
            break
        label = new
    moved = label != np.arange(len(nodes))
    return nodes[moved], nodes[label[moved]]


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the least node that it can reach.

    ``links`` has the columns ``a`` and ``b`` of one orderable type; direction,
    repeats and self-links do not matter. Returns ``node`` and ``component``
    for every node that can reach a smaller one.

    Each round hangs the larger neighbours of a node on its least neighbour,
    then the smaller ones. Stars merge until every node hangs on its
    component's least node, after a number of rounds that grows with the
    logarithm of the longest path. Hubs are only ever aggregated or joined, so
    no task needs all neighbours of a node in memory.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a <> b").distinct(), "links")
    mark = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.first("a"), F.min("b")).alias("m"))
        large = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .where("a <> b").distinct())
        large = stored(large, "links")
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
                 .unionByName(low.select("a", F.col("m").alias("b"))).distinct())
        edges = stored(small, "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        mark = now
