"""Quality scores from a generalised additive model with pairwise interactions.

Every document is described by a dozen figures about its whole text.  The model
is a sum of lookup tables: one over the bins of each figure and some over the
bins of two figures together.  Training cycles over the figures; each visit fits
a shallow tree to the current errors and adds a fraction of it to the table.  A
score is then a few table look-ups, made for a whole batch at once.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from occspark.llm import scan
from occspark.llm.tables import read_table, text_or_empty, with_fields

#: At most so many labelled documents are brought to the driver for training.
TRAINING_ROWS = 20_000
#: A document with at least this score counts as good.
THRESHOLD = 0.3

_UPPER, _LOWER, _DIGIT = ((scan.LETTERS & (np.arange(256) >= a) & (np.arange(256) <= b)).astype(np.float64)
                          for a, b in ((65, 90), (97, 122), (48, 57)))


def _bytes(characters: bytes) -> np.ndarray:
    table = np.zeros(256)
    table[list(characters)] = 1
    return table


_CLASSES = {"upper": _UPPER, "lower": _LOWER, "digit": _DIGIT, "shout": _bytes(b"!?"), "stop": _bytes(b".,;:"),
            "symbol": _bytes(b"#$%&*+=<>@^~{}[]\\"), "bar": _bytes(b"|/_-"), "line": _bytes(b"\n"), "space": _bytes(b" \t\r")}
FEATURES = [*_CLASSES, "length", "word_length", "repeated", "long_words"]


def text_features(column: pa.Array) -> np.ndarray:
    """One row of figures for each text: shares of character classes, lengths and repetition."""
    rows = []
    for _, _, raw, at in scan.slices(column):
        size = np.maximum(np.diff(at), 1)
        words = scan.Words(raw, at, scan.VISIBLE)
        n = len(at) - 1
        count = np.maximum(np.bincount(words.doc, minlength=n), 1)
        hashes, length = words.hashes(), words.end - words.start
        again = np.zeros(len(hashes))
        again[1:] = (hashes[1:] == hashes[:-1]) & (words.doc[1:] == words.doc[:-1])
        figures = [scan.per_text(table[raw], at) / size for table in _CLASSES.values()]
        figures += [np.log1p(np.diff(at)), np.bincount(words.doc, length, n) / count,
                    np.bincount(words.doc, again, n) / count, np.bincount(words.doc, length > 20, n) / count]
        rows.append(np.stack(figures, 1))
    return np.concatenate(rows) if rows else np.zeros((0, len(FEATURES)))


@dataclass
class AdditiveModel:
    """Bin edges for each feature, and the tables that are summed."""

    edges: list[np.ndarray]
    intercept: float
    single: np.ndarray
    pairs: dict[tuple[int, int], np.ndarray]

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of ``x``."""
        bins = _binned(x, self.edges)
        total = np.full(len(x), self.intercept)
        for j, table in enumerate(self.single):
            total += table[bins[:, j]]
        for (i, j), table in self.pairs.items():
            total += table[bins[:, i], bins[:, j]]
        return 1 / (1 + np.exp(-total))


def _binned(x: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    return np.stack([np.searchsorted(e, x[:, j], side="right") for j, e in enumerate(edges)], 1)


def _cut(error: np.ndarray, weight: np.ndarray, ridge: float = 5.0) -> tuple[float, int]:
    """The best place to cut a row of bins in two, and what it gains."""
    left_e, left_w = np.cumsum(error)[:-1], np.cumsum(weight)[:-1]
    all_e, all_w = error.sum(), weight.sum()
    gain = left_e**2 / (left_w + ridge) + (all_e - left_e)**2 / (all_w - left_w + ridge) - all_e**2 / (all_w + ridge)
    best = int(np.argmax(gain))
    return float(gain[best]), best + 1


def _leaves(error: np.ndarray, weight: np.ndarray, depth: int, ridge: float = 5.0) -> np.ndarray:
    """A tree of ``depth`` over one row of bins: the step for each bin."""
    if depth and len(error) > 1:
        gain, at = _cut(error, weight, ridge)
        if gain > 1e-9:
            return np.concatenate([_leaves(error[:at], weight[:at], depth - 1, ridge),
                                   _leaves(error[at:], weight[at:], depth - 1, ridge)])
    return np.full(len(error), error.sum() / (weight.sum() + ridge))


def _quadrants(error: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """A tree over two features: cut the first, then each side by the second."""
    gain, at = _cut(error.sum(1), weight.sum(1))
    steps = np.zeros_like(error)
    for side in (slice(0, at), slice(at, None)):
        e, w = error[side].sum(0), weight[side].sum(0)
        gain += max(_cut(e, w)[0], 0)
        steps[side] = _leaves(e, w, 1)
    return gain, steps


def _edges(values: np.ndarray, bins: int) -> np.ndarray:
    """At most ``bins`` - 1 edges: half of them share out the rows, half share out the range, where rare values lie."""
    if not len(values):
        return np.zeros(0)
    inner = np.linspace(0, 1, bins // 2 + 1)[1:-1]
    return np.unique(np.concatenate([np.quantile(values, inner), values.min() + np.ptp(values) * inner]))


def fit_additive(x: np.ndarray, y: np.ndarray, bins: int = 24, rounds: int = 150, pairs: int = 6,
                 rate: float = 0.15) -> AdditiveModel:
    """Fit the tables by cyclic boosting, first one by one and then for the most useful pairs.

    Without rows, or with one label only, the score is the smoothed share of label 1.
    """
    width = x.shape[1]
    prior = (y.sum() + 1) / (len(y) + 2)
    intercept = float(np.log(prior / (1 - prior)))
    edges = [_edges(x[:, j], bins) for j in range(width)]
    single = np.zeros((width, bins))
    model = AdditiveModel(edges, intercept, single, {})
    if len(np.unique(y)) < 2:
        return model
    binned = _binned(x, edges)
    total = np.full(len(y), intercept)

    def errors() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for j in range(width):
            e, w = errors()
            step = rate * _leaves(np.bincount(binned[:, j], e, bins), np.bincount(binned[:, j], w, bins), 2)
            single[j] += step
            total += step[binned[:, j]]

    def tables(i: int, j: int) -> tuple[float, np.ndarray]:
        e, w = errors()
        cell = binned[:, i] * bins + binned[:, j]
        return _quadrants(*(np.bincount(cell, v, bins * bins).reshape(bins, bins) for v in (e, w)))

    chosen = sorted(combinations(range(width), 2), key=lambda p: -tables(*p)[0])[:pairs]
    model.pairs = {p: np.zeros((bins, bins)) for p in chosen}
    for _ in range(rounds // 3):
        for i, j in chosen:
            step = rate * tables(i, j)[1]
            model.pairs[i, j] += step
            total += step[binned[:, i], binned[:, j]]
    return model


def held_out(key) -> F.Column:
    """True for the fifth of all ids that is kept from training."""
    return F.crc32(key.cast("string").cast("binary")) % 5 == 0


def train_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> AdditiveModel:
    """Fit a model to at most ``rows`` labelled documents outside the held-out fifth.

    The rows are those with the smallest hashes of their ids.  Labels that are
    null or belong to no document are left out.
    """
    chosen = (labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
              .select("doc_id", F.col("quality").cast("double").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(F.broadcast(chosen), "doc_id").select("label", "text")

    def figures(batches):
        for batch in batches:
            x = text_features(batch["text"])
            yield pa.RecordBatch.from_arrays([batch["label"], *map(pa.array, x.T)], ["label", *FEATURES])

    schema = ", ".join(f"{name} double" for name in ("label", *FEATURES))
    sample = texts.mapInArrow(figures, schema).toPandas().sort_values(["label", *FEATURES]).to_numpy(np.float64)
    return fit_additive(sample[:, 1:], sample[:, 0])


def score_quality(docs: DataFrame, model: AdditiveModel, threshold: float = THRESHOLD) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) to every document.

    Every column of ``docs`` stays, but for earlier columns of those two names.
    A null text is scored as an empty one.
    """
    kept = docs.drop("score", "predicted")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = kept.columns

    def scored(batches):
        for batch in batches:
            score = shared.value.score(text_features(batch[names.index("text")]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score)], [*batch.schema.names, "score"])

    return kept.mapInArrow(scored, with_fields(kept, "score double")).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document with a model trained on the labelled ones."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    model = train_quality(docs, read_table(spark, sf_dir, "labels"))
    return (score_quality(docs, model)
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted"))
