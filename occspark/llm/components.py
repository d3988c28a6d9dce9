"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from occspark.sinks.stage import stored


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0 to n - 1 and edges a-b, the smallest node of each node's component."""
    root = np.arange(n)
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return root
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(upper := root[root], root):
            root = upper


def connected(edges: DataFrame) -> DataFrame:
    """For edges (a, b) of type long, each node with the smallest node of its component.

    Every round first links the larger neighbours of a node to the smallest one, then
    the smaller ones; the edges become stars after a number of rounds that grows with
    the logarithm of the graph.  Minima are combined before they are shuffled, so the
    centre of a very large star is no single task's work.
    """
    def smallest(links: DataFrame) -> DataFrame:
        return links.groupBy("a").agg(F.min("b").alias("low"))

    links = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = smallest(both).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        small = large.join(smallest(large), "a")
        links = stored(small.select(F.explode(F.array(
            F.struct("a", F.col("low").alias("b")),
            F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("link")).select("link.*").where("a <> b").distinct(), "links")
