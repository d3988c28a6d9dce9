"""Hard negatives for anchors among embeddings: rows of another label that score nearly like a positive.

Scores are exact integers.  Vectors are rounded to integers, their residues modulo a few small
primes are multiplied as float32 matrices, in which no sum can lose a digit, and the signed
score is put together again by Chinese remaindering.  Anchors and rows meet in tiles of bounded
size, each tile hands on its best, and windows over those choose the final ones.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from occspark.sinks.stage import stored

#: Anchors and rows of a tile, about, and scores held at once.
TILE_ANCHORS, TILE_ROWS, HELD_SCORES = 8192, 8192, 4_000_000
#: Columns multiplied before residues are taken again; primes stay below PRIME_LIMIT, so sums of products stay below 2**24.
COLUMNS, PRIME_LIMIT = 256, 512
#: Squared lengths from here on could carry a score, a hundredfold, beyond a long.
LONGEST = 2.0**56


def primes_for(bound: int) -> list[int]:
    """The largest primes below PRIME_LIMIT whose product tells all numbers from -bound to bound apart."""
    chosen, product = [], 1
    for p in range(PRIME_LIMIT - 1, 2, -2):
        if product > 2 * bound:
            break
        if all(p % q for q in range(3, int(p**0.5) + 1, 2)):
            chosen.append(p)
            product *= p
    return chosen


def _centred(values: np.ndarray, prime: int) -> np.ndarray:
    """Residues from -(prime - 1) / 2 to (prime - 1) / 2."""
    half = prime // 2
    return np.mod(values + half, prime) - half


def residues(vectors: np.ndarray, primes: list[int]) -> list[np.ndarray]:
    # Large doubles are reduced first, so that adding half a prime is exact.
    return [_centred(np.fmod(vectors, p), p).astype(np.float32) for p in primes]


def exact_scores(left: list[np.ndarray], right: list[np.ndarray], primes: list[int]) -> np.ndarray:
    """Inner products of all rows of ``left`` with all rows of ``right``, both given by their residues."""
    value, product = None, 1
    for a, b, p in zip(left, right, primes):
        remainder = np.zeros((len(a), len(b)), np.int64)
        for at in range(0, a.shape[1], COLUMNS):
            remainder += (a[:, at:at + COLUMNS] @ b[:, at:at + COLUMNS].T).astype(np.int64)
        if value is None:
            value = _centred(remainder, p)
        else:
            value += product * _centred(np.mod(remainder - value, p) * pow(product, -1, p), p)
        product *= p
    return value


@dataclass
class Block:
    """Rows of a tile: ids, labels and residues; for anchors also their keys and, once known, positives."""

    key: np.ndarray
    ids: np.ndarray
    label: np.ndarray
    parts: list[np.ndarray]
    positives: list[list[dict]]

    @classmethod
    def of(cls, table: pa.Table, primes: list[int]) -> Block:
        flat = table["parts"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        return cls(table["key"].to_numpy(), table["vec_id"].to_numpy(), table["label"].to_numpy(),
                   residues(flat.reshape(len(table), -1), primes), table["positives"].to_pylist())

    def take(self, at: np.ndarray) -> Block:
        return Block(self.key[at], self.ids[at], self.label[at], [p[at] for p in self.parts], [self.positives[i] for i in at])


def _first(group: np.ndarray, k: int) -> np.ndarray:
    """Which of the rows, sorted by group, are among the first ``k`` of theirs."""
    return np.arange(len(group)) - np.searchsorted(group, group) < k


def _ranked(scores: np.ndarray, keep: np.ndarray, rows: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, row, score) of the scores to keep, by anchor, highest first, ties by smaller id."""
    anchor, row = np.nonzero(keep)
    score = scores[anchor, row]
    order = np.lexsort((rows.ids[row], -score, anchor))
    return anchor[order], row[order], score[order]


def _best_positives(anchors: Block, rows: Block, primes: list[int], k: int):
    """The ``k`` best rows of each anchor's own label."""
    for label in np.intersect1d(anchors.label, rows.label):
        own, same = anchors.take(np.flatnonzero(anchors.label == label)), rows.take(np.flatnonzero(rows.label == label))
        scores = exact_scores(own.parts, same.parts, primes)
        keep = own.ids[:, None] != same.ids
        if scores.shape[1] > k:
            scores = np.where(keep, scores, np.iinfo(np.int64).min)
            keep &= scores >= np.partition(scores, -k, axis=1)[:, -k, None]
        anchor, row, score = _ranked(scores, keep, same)
        best = _first(anchor, k)
        yield {"key": own.key[anchor[best]], "anchor_id": own.ids[anchor[best]], "place": np.zeros(best.sum(), np.int64),
               "positive_id": same.ids[row[best]], "positive_score": score[best],
               "negative_id": np.zeros(best.sum(), np.int64), "negative_score": np.zeros(best.sum(), np.int64)}


def _best_negatives(anchors: Block, rows: Block, primes: list[int], k: int, percent: int):
    """For each positive of each anchor, the ``k`` best rows of other labels from ``percent`` of its score up to all of it."""
    most = max(len(p) for p in anchors.positives)
    # Positives of negative score have no such rows; neither has an empty place.
    top = np.array([[x["score"] for x in p] + [-1] * (most - len(p)) for p in anchors.positives], np.int64)
    ids = np.array([[x["vec_id"] for x in p] + [0] * (most - len(p)) for p in anchors.positives], np.int64)
    scores = exact_scores(anchors.parts, rows.parts, primes)
    least = np.where(top < 0, np.iinfo(np.int64).max, -(-percent * top // 100))
    keep = (anchors.label[:, None] != rows.label) & (scores <= top.max(1)[:, None]) & (scores >= least.min(1)[:, None])
    anchor, row, score = _ranked(scores, keep, rows)
    for place in range(most):
        within = np.flatnonzero((score <= top[anchor, place]) & (score >= least[anchor, place]))
        best = within[_first(anchor[within], k)]
        at = anchor[best]
        yield {"key": anchors.key[at], "anchor_id": anchors.ids[at], "place": np.full(len(at), place), "positive_id": ids[at, place],
               "positive_score": top[at, place], "negative_id": rows.ids[row[best]], "negative_score": score[best]}


FOUND = "key long, anchor_id long, place long, positive_id long, positive_score long, negative_id long, negative_score long"


def _in_tiles(anchors: DataFrame, rows: DataFrame, counts: tuple[int, int], primes: list[int], best) -> DataFrame:
    """What ``best(anchors, rows, primes)`` yields for the anchors and rows of every tile."""
    across, down = (max(1, -(-n // size)) for n, size in zip(counts, (TILE_ANCHORS, TILE_ROWS)))
    spread = lambda n: F.pmod(F.xxhash64("key"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    columns = ["size", "across", "down", "is_row", "key", "vec_id", "label", "parts", "positives"]
    both = (anchors.withColumn("across", spread(across)).withColumn("down", every(down)).withColumn("is_row", F.lit(0)).select(columns)
            .unionByName(rows.withColumn("positives", F.lit(None).cast(anchors.schema["positives"].dataType))
                         .withColumn("down", spread(down)).withColumn("across", every(across)).withColumn("is_row", F.lit(1)).select(columns)))

    def searched(batches):
        tile, held, block = None, [], None
        for batch in batches:
            marks = np.stack([batch[c].to_numpy() for c in columns[:4]])
            cuts = [0, *(np.flatnonzero((marks[:, 1:] != marks[:, :-1]).any(0)) + 1).tolist(), len(batch)]
            for a, b in zip(cuts, cuts[1:]):
                *own, is_row = marks[:, a].tolist() if b > a else (None,)
                part = pa.Table.from_batches([batch.slice(a, b - a)])
                if own != tile:
                    tile, held, block = own, [], None
                if not is_row:
                    held.append(part)
                    continue
                if not held:
                    continue
                block = block or Block.of(pa.concat_tables(held), primes)
                found, step = Block.of(part, primes), max(1, HELD_SCORES // len(part))
                for at in range(0, len(block.ids), step):
                    for result in best(block.take(np.arange(at, min(at + step, len(block.ids)))), found, primes):
                        yield pa.RecordBatch.from_pydict({c: pa.array(v, pa.int64()) for c, v in result.items()})

    return (both.repartition(across * down, "size", "across", "down").sortWithinPartitions("size", "across", "down", "is_row")
            .mapInArrow(searched, FOUND))


def _rounded(vectors: DataFrame, scale: int) -> DataFrame:
    """Usable rows with their vector times ``scale``, rounded down."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    parts: Column = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    # Rounding through a long would cut off what does not fit; such vectors are too long in any case.
    usable = vectors.where("vec_id is not null and label is not null and size(embedding) > 0").where(F.forall("embedding", finite))
    rows = usable.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.size("embedding").alias("size"), parts.alias("parts"),
                         F.xxhash64("vec_id", "label", "embedding").alias("key"),
                         F.aggregate("embedding", F.lit(0.0), lambda total, x: total + (F.abs(x.cast("double")) * scale + 1) ** 2).alias("square"))
    return rows.where(F.col("square") < LONGEST)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, percent: int = 80, scale: int = 256) -> DataFrame:
    """For each anchor and each of its positives, rows of another label that are hard to tell from the positive.

    Both tables have vec_id, embedding and label.  A score is the inner product with the anchor,
    of vectors times ``scale`` and rounded down.  An anchor's positives are the ``positives``
    best other rows of its label; the hard negatives of a positive are the ``negatives`` best rows
    of other labels that score ``percent`` in a hundred of it or more, but not higher.  Ties go to the smaller vec_id.

    Columns: anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score.
    Rows without id or label, and vectors that are null, empty, too long (``LONGEST``) or hold null
    or non-finite numbers take no part.  Vectors are compared with those of their own number of
    components.  Rows with an anchor's id are never its positives.  Equal anchors count once.
    """
    rows = stored(_rounded(vectors, scale), "rounded-vectors")
    asked = stored(_rounded(anchors, scale).dropDuplicates(["key"]), "rounded-anchors")
    count, longest = rows.agg(F.count(F.lit(1)), F.max("square")).first()
    asking, farthest = asked.agg(F.count(F.lit(1)), F.max("square")).first()
    primes, counts = primes_for(int(max(longest or 0, farthest or 0)) + 1), (asking, count)

    none = F.lit(None).cast("array<struct<place: long, vec_id: long, score: long>>")
    near = _in_tiles(asked.withColumn("positives", none), rows, counts, primes, lambda a, r, p: _best_positives(a, r, p, positives))
    order = Window.partitionBy("key").orderBy(F.col("positive_score").desc(), "positive_id")
    chosen = near.withColumn("place", F.row_number().over(order).cast("long")).where(F.col("place") <= positives)
    lists = chosen.groupBy("key").agg(F.sort_array(F.collect_list(  # a few for each anchor
        F.struct("place", F.col("positive_id").alias("vec_id"), F.col("positive_score").alias("score")))).alias("positives"))
    paired = stored(asked.join(lists, "key"), "anchors-with-positives")

    hard = _in_tiles(paired, rows, counts, primes, lambda a, r, p: _best_negatives(a, r, p, negatives, percent))
    order = Window.partitionBy("key", "place").orderBy(F.col("negative_score").desc(), "negative_id")
    return (hard.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
