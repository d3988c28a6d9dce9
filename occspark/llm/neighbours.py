"""Approximate nearest neighbours by cosine over robust-pruned directed graphs.

Vectors are dealt to shards.  Each shard builds a graph: a greedy search for a vector
finds neighbours to choose from, and pruning keeps those that no kept neighbour is much
closer to, so edges lead in many directions.  Queries then run a beam search over the
graph of every shard, and the best of all shards are scored again on the original vectors.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from occspark.llm.tables import read_table

#: Edges of a node, vectors in the beam while building and while searching, and how many start a search.
DEGREE, BUILD_BEAM, SEARCH_BEAM, STARTS = 24, 48, 160, 16
#: Shards number one for so many square roots of the vectors: they grow, and so do their number and the work of queries.
SHARD_ROOTS = 30
#: An edge is dropped if a kept neighbour is nearer to its end by this factor.
RELAXED = 1.2


@dataclass
class Graph:
    """Unit vectors, the edges of each (-1: none) and the nodes where searches begin."""

    vectors: np.ndarray
    edges: np.ndarray
    starts: np.ndarray


def beam_search(graph: Graph, queries: np.ndarray, beam: int, expand: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` nearest nodes met for each query, nearest first, with their distances (-1 and inf: none)."""
    rows, n = len(queries), len(graph.vectors)
    seen = np.zeros((rows, n), bool)
    seen[:, graph.starts] = True
    node = np.full((rows, beam), -1)
    far = np.full((rows, beam), np.inf, np.float32)
    first = min(beam, len(graph.starts))
    away = 1 - queries @ graph.vectors[graph.starts].T
    order = np.argsort(away, axis=1, kind="stable")[:, :first]
    node[:, :first], far[:, :first] = graph.starts[order], np.take_along_axis(away, order, 1)
    opened = node < 0
    while not opened.all():
        turn = ~opened & (np.cumsum(~opened, axis=1) <= expand)
        opened |= turn
        query, place = np.nonzero(turn)
        near = graph.edges[node[query, place]]
        query = np.repeat(query, near.shape[1])[near.ravel() >= 0]
        pair = query * n + near[near >= 0]
        pair = np.unique(pair[~seen.ravel()[pair]])
        if not len(pair):
            continue
        seen.ravel()[pair] = True
        query, found = np.divmod(pair, n)
        away = 1 - np.einsum("ij,ij->i", graph.vectors[found], queries[query])
        # New nodes are laid out side by side for each query and merged into its beam.
        count = np.bincount(query, minlength=rows)
        column = beam + np.arange(len(query)) - np.repeat(np.cumsum(count) - count, count)
        width = beam + count.max()
        all_node, all_far, all_open = np.full((rows, width), -1), np.full((rows, width), np.inf, np.float32), np.ones((rows, width), bool)
        all_node[:, :beam], all_far[:, :beam], all_open[:, :beam] = node, far, opened
        all_node[query, column], all_far[query, column], all_open[query, column] = found, away, False
        order = np.argsort(all_far, axis=1)[:, :beam]
        node, far, opened = (np.take_along_axis(x, order, 1) for x in (all_node, all_far, all_open))
    return node, far


def robust_prune(vectors: np.ndarray, node: np.ndarray, far: np.ndarray, degree: int) -> np.ndarray:
    """Of each row of candidates (sorted by distance; inf: none) the edges to keep."""
    kept = np.full((len(node), degree), -1)
    left, own = far.copy(), vectors[np.maximum(node, 0)]
    for k in range(degree):
        best = np.argmin(left, axis=1)
        rows = np.flatnonzero(np.isfinite(left[np.arange(len(left)), best]))
        if not len(rows):
            break
        best = best[rows]
        kept[rows, k] = node[rows, best]
        between = 1 - np.einsum("ijk,ik->ij", own[rows], own[rows, best])
        rest = left[rows]
        # Distances are half the squared length, so the factor counts twice.
        rest[RELAXED**2 * between <= rest] = np.inf
        rest[np.arange(len(rows)), best] = np.inf
        left[rows] = rest
    return kept


def build_graph(vectors: np.ndarray, degree: int = DEGREE, beam: int = BUILD_BEAM, seed: int = 0) -> Graph:
    """Begin with random edges, then search for, prune and link every vector in batches."""
    n, random = len(vectors), np.random.default_rng(seed)
    graph = Graph(vectors, random.integers(0, n, (n, degree)), random.permutation(n)[:STARTS])
    batch = max(16, min(1024, 1 + n // 8, 50_000_000 // n))
    order = random.permutation(n)
    for at in range(0, n, batch):
        own = order[at:at + batch]
        node, far = beam_search(graph, vectors[own], beam)
        far = np.where(node == own[:, None], np.inf, far)
        graph.edges[own] = chosen = robust_prune(vectors, node, far, degree)
        # Link back; a node that gets too many edges is pruned again.
        source, target = np.repeat(own, degree)[chosen.ravel() >= 0], chosen[chosen >= 0]
        if not len(target):
            continue
        by = np.argsort(target, kind="stable")
        source, target = source[by], target[by]
        ends, first, count = np.unique(target, return_index=True, return_counts=True)
        found = np.full((len(ends), degree + count.max()), -1)
        found[:, :degree] = graph.edges[ends]
        found[np.repeat(np.arange(len(ends)), count), degree + np.arange(len(target)) - np.repeat(first, count)] = source
        found.sort(axis=1)
        found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
        for part in range(0, len(ends), 1024):
            some, end = found[part:part + 1024], ends[part:part + 1024]
            away = 1 - np.einsum("ijk,ik->ij", vectors[np.maximum(some, 0)], vectors[end])
            away[(some < 0) | (some == end[:, None])] = np.inf
            graph.edges[end] = robust_prune(vectors, some, away, degree)
    return graph


class Shard:
    """The vectors of one shard; equal vectors are one node, known by its smallest ids."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        raw = np.ascontiguousarray(vectors).view(np.dtype((np.void, vectors.itemsize * vectors.shape[1]))).ravel()
        _, first, node = np.unique(raw, return_index=True, return_inverse=True)
        order = np.lexsort((ids, node))
        begin = np.searchsorted(node[order], np.arange(len(first)))
        self.rank = np.arange(k + 1)
        at = begin[:, None] + self.rank
        size = np.append(begin[1:], len(ids)) - begin
        self.ids = np.where(self.rank < size[:, None], ids[order[np.minimum(at, len(ids) - 1)]], -1)
        self.held = self.rank < size[:, None]
        self.vectors = vectors[first].astype(np.float64)
        self.length = np.sqrt(np.einsum("ij,ij->i", self.vectors, self.vectors))
        self.graph = build_graph((self.vectors / self.length[:, None]).astype(np.float32))
        self.k = k

    def nearest(self, ids: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query id, vector id, cosine) of the best ``k`` vectors that are not the query's own row."""
        queries = queries.astype(np.float64)
        length = np.sqrt(np.einsum("ij,ij->i", queries, queries))
        node = search_graph(self.graph, (queries / length[:, None]).astype(np.float32))[:, :8 * (self.k + 1)]
        score = np.einsum("ijk,ik->ij", self.vectors[node], queries) / (self.length[node] * length[:, None])
        found = self.ids[node]
        usable = self.held[node] & (node >= 0)[:, :, None] & (found != ids[:, None, None])
        query, place, copy = np.nonzero(usable)
        score, found = score[query, place], found[query, place, copy]
        order = np.lexsort((found, -score, query))
        query = query[order]
        best = np.arange(len(query)) - np.searchsorted(query, query) < self.k
        return ids[query[best]], found[order][best], score[order][best]


def search_graph(graph: Graph, queries: np.ndarray, beam: int = SEARCH_BEAM) -> np.ndarray:
    batch = max(16, min(256, 50_000_000 // len(graph.vectors)))
    return np.concatenate([beam_search(graph, queries[i:i + batch], beam)[0] for i in range(0, len(queries), batch)])


def _usable(vectors: DataFrame) -> DataFrame:
    """Rows with a vector of finite numbers that are not all zero."""
    return vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & F.exists("embedding", lambda x: x != 0)
                         & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` nearest of ``vectors`` for each of ``queries`` by cosine, itself (by vec_id) left out.

    Both have vec_id and embedding.  Columns: query_id, rank (from 1), vec_id, score.
    Ties go to the smaller vec_id; with fewer than ``k`` candidates all are returned.
    Null and zero vectors and those with null or non-finite parts take no part, and
    vectors are compared with those of the same length only.

    The nearest are found approximately, their scores are exact in double precision.
    """
    stored_rows = _usable(vectors.select("vec_id", "embedding")).withColumn("size", F.size("embedding"))
    shards = max(1, round(math.sqrt(stored_rows.count()) / SHARD_ROOTS))
    asked = _usable(queries.select("vec_id", "embedding")).withColumn("size", F.size("embedding"))
    both = (stored_rows.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")).withColumn("asks", F.lit(0))
            .unionByName(asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).withColumn("asks", F.lit(1))))
    columns = ["size", "shard", "asks", "vec_id", "embedding"]

    def searched(batches):
        key, ids, parts, shard = None, [], [], None
        for batch in batches:
            size, number, asks, vec, _ = (c.to_numpy(zero_copy_only=False) if i < 4 else None for i, c in enumerate(batch.columns))
            cuts = np.flatnonzero((np.diff(size) != 0) | (np.diff(number) != 0) | (np.diff(asks) != 0)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(vec)]):
                if a == b:
                    continue
                if key != (size[a], number[a]):
                    key, ids, parts, shard = (size[a], number[a]), [], [], None
                rows = batch["embedding"].slice(a, b - a).flatten().to_numpy(zero_copy_only=False).reshape(b - a, -1)
                if not asks[a]:
                    ids.append(vec[a:b])
                    parts.append(rows)
                elif parts:
                    shard = shard or Shard(np.concatenate(ids), np.concatenate(parts), k)
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in shard.nearest(vec[a:b], rows)], ["query_id", "vec_id", "score"])

    found = (both.select(columns).repartitionByRange(shards, "size", "shard").sortWithinPartitions("size", "shard", "asks", "vec_id")
             .mapInArrow(searched, "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding among all others."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 50 == 0))
