"""Connected components: of links in one task, and of links spread over a cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.session import checkpoint_root


def local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest node that each of the nodes 0 to n - 1 is linked to, itself included."""
    label = np.arange(n)
    while True:
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return label
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label[label] != label).any():
            label = label[label]


def star_components(links: DataFrame) -> DataFrame:
    """Return (node, root) for every node of ``links`` (a, b) that isn't its component's smallest.

    Alternates two steps until nothing changes: each node hands its larger neighbours to its smallest
    neighbour, then its smaller ones. Smallest neighbours are found by partial aggregation, so a node
    with many links is never gathered in one group. Every round is a checkpoint.
    """
    checkpoint_root(links.sparkSession)

    def step(edges: DataFrame, larger: bool) -> DataFrame:
        ends = edges.select(F.col("a").alias("u"), F.col("b").alias("v"))
        if larger:
            ends = ends.union(edges.select("b", "a"))
        least = ends.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        handed = ends.join(least, "u")
        if larger:
            handed = handed.where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
        else:
            handed = handed.where("v <> m").select(F.col("v").alias("a"), F.col("m").alias("b")).union(
                least.select("u", "m"))
        return handed.where("a <> b").distinct()

    def state(edges: DataFrame):
        return edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where(
        "a <> b").distinct().checkpoint()
    before = state(edges)
    while before[0]:
        edges = step(step(edges, True), False).checkpoint()
        now = state(edges)
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
