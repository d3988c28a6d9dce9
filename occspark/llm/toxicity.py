"""Severity of abusive language by cumulative-link ordinal regression.

A document is described by which telling terms it holds: words and the beginnings of
words, so that inflected forms count together.  One weight for each term is shared by
all thresholds between grades; the model gives the probability that a document is at
or above each grade, and their sum is the expected severity.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from occspark.llm import scan
from occspark.llm.tables import read_table, text_or_empty, with_fields
from occspark.sinks.stage import stored

#: At most so many labelled documents are used for training.
TRAINING_ROWS = 20_000
#: At most so many terms have a weight.
TERMS = 2048
#: A toxic training document with so many different telling terms is of the next grade.
GRADE_TERMS = (4, 12)
#: Besides whole words (None), words are known by so many of their first bytes.
_FORMS = (None, 4, 5, 6)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _terms(column: pa.Array):
    """Yield (first row, rows, document of each term, hash of each term) for parts of a column."""
    for first, last, raw, at in scan.slices(column):
        words = scan.Words(_LOWER[raw], at)
        for i, longest in enumerate(_FORMS):
            yield first, last - first, words.doc, words.hashes(longest) ^ np.uint64(i)


@dataclass
class SeverityModel:
    """Terms (sorted hashes) with their weights, and the thresholds between grades."""

    terms: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def found(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Which document holds which term, each pair once."""
        if not len(self.terms):
            return np.zeros(0, int), np.zeros(0, int)
        # A small table on 16 bits of the hash rules out nearly all words before the search.
        maybe = np.zeros(1 << 16, bool)
        maybe[self.terms >> np.uint64(48)] = True
        pairs = [np.zeros(0, np.int64)]
        for first, _, doc, term in _terms(column):
            near = maybe[term >> np.uint64(48)]
            doc, term = doc[near], term[near]
            at = np.minimum(np.searchsorted(self.terms, term), len(self.terms) - 1)
            hit = self.terms[at] == term
            pairs.append(np.unique((doc[hit] + first) * len(self.terms) + at[hit]))
        return np.divmod(np.unique(np.concatenate(pairs)), len(self.terms))

    def at_least(self, column: pa.Array) -> np.ndarray:
        """For each text the probability of each grade or a higher one, from grade 1 on."""
        doc, term = self.found(column)
        total = np.bincount(doc, self.weights[term], len(column))
        return 1 / (1 + np.exp(self.thresholds[None, :] - total[:, None]))


def fit_cumulative(doc: np.ndarray, term: np.ndarray, grade: np.ndarray, terms: int, ridge: float = 2.0,
                   steps: int = 500) -> tuple[np.ndarray, np.ndarray]:
    """Weights of terms and ordered thresholds, by gradient ascent on the penalised likelihood.

    ``doc`` and ``term`` list which rows hold which terms; ``grade`` runs from 0.
    """
    n, top = len(grade), int(grade.max())
    weights = np.zeros(terms)
    above = np.array([(np.sum(grade >= k) + 1) / (n + 2) for k in range(1, top + 1)])
    start = np.log(1 / above - 1)
    # Thresholds are a first one and the logarithms of the gaps, which keeps them in order.
    free = np.concatenate([start[:1], np.log(np.maximum(np.diff(start), 0.05))])
    moment, scale = np.zeros(terms + top), np.zeros(terms + top)
    for step in range(1, steps + 1):
        thresholds = np.cumsum(np.concatenate([free[:1], np.exp(free[1:])]))
        total = np.bincount(doc, weights[term], n)
        reach = 1 / (1 + np.exp(thresholds[None, :] - total[:, None]))
        reach = np.concatenate([np.ones((n, 1)), reach, np.zeros((n, 1))], 1)
        low, high = reach[np.arange(n), grade], reach[np.arange(n), grade + 1]
        share = np.maximum(low - high, 1e-12)
        slope = 1 - low - high
        by_threshold = np.zeros(top + 2)
        np.add.at(by_threshold, grade, -low * (1 - low) / share)
        np.add.at(by_threshold, grade + 1, high * (1 - high) / share)
        by_threshold = by_threshold[1:-1]
        tail = np.cumsum(by_threshold[::-1])[::-1]
        gradient = np.concatenate([np.bincount(term, slope[doc], terms) - ridge * weights,
                                   tail[:1], tail[1:] * np.exp(free[1:])])
        moment = 0.9 * moment + 0.1 * gradient
        scale = 0.99 * scale + 0.01 * gradient**2
        move = 0.05 * (moment / (1 - 0.9**step)) / (np.sqrt(scale / (1 - 0.99**step)) + 1e-8)
        weights += move[:terms]
        free += move[terms:]
    return weights, np.cumsum(np.concatenate([free[:1], np.exp(free[1:])]))


def _telling_terms(sample: DataFrame, toxic: int, rows: int, limit: int) -> np.ndarray:
    """The terms most over-represented in toxic documents, as sorted hashes."""
    def counted(batches):
        for batch in batches:
            label = batch["toxic"].to_numpy(zero_copy_only=False)
            for first, n, doc, term in _terms(batch["text"]):
                order = np.lexsort((doc, term))
                doc, term = doc[order], term[order]
                new = np.ones(len(term), bool)
                new[1:] = (term[1:] != term[:-1]) | (doc[1:] != doc[:-1])
                doc, term = doc[new], term[new]
                at = np.flatnonzero(np.concatenate([[True], term[1:] != term[:-1]])) if len(term) else np.zeros(0, int)
                marked = np.add.reduceat(label[first:first + n][doc].astype(np.int64), at) if len(at) else at
                total = np.diff(np.append(at, len(term)))
                yield pa.RecordBatch.from_arrays([pa.array(term[at].view(np.int64)), pa.array(marked), pa.array(total)], ["term", "marked", "total"])

    share = toxic / max(rows, 1)
    expected = F.col("total") * share
    best = (sample.mapInArrow(counted, "term long, marked long, total long")
            .groupBy("term").agg(F.sum("marked").alias("marked"), F.sum("total").alias("total"))
            .where((F.col("marked") >= 2) & (F.col("marked") > 2 * expected))
            .orderBy(((F.col("marked") - expected) / F.sqrt(expected)).desc(), "term").limit(limit))
    return np.sort(np.array([row["term"] for row in best.collect()], np.int64).view(np.uint64))


def train_toxicity(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, terms: int = TERMS) -> SeverityModel:
    """Fit a model to at most ``rows`` labelled documents, those with the smallest hashes of their ids.

    Labels say only whether a document is toxic.  A toxic one is graded by how many
    different telling terms it holds (see ``GRADE_TERMS``), so severity tells a single
    slip from sustained abuse.  Without toxic documents every severity is zero.
    """
    chosen = (labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
              .select("doc_id", F.col("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    sample = stored(docs.select("doc_id", text_or_empty().alias("text")).join(F.broadcast(chosen), "doc_id"), "labelled")
    n, toxic = sample.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    telling = _telling_terms(sample, toxic, n, terms)
    model = SeverityModel(telling, np.zeros(len(telling)), np.array([np.inf]))
    if not len(telling) or toxic in (0, n):
        return model

    def described(batches):
        for batch in batches:
            doc, term = model.found(batch["text"])
            held = np.split(term.astype(np.int32), np.searchsorted(doc, np.arange(1, len(batch["text"]))))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["toxic"], pa.array(held, pa.list_(pa.int32()))],
                                             ["doc_id", "toxic", "held"])

    schema = with_fields(sample.select("doc_id"), "toxic int, held array<int>")
    found = sample.mapInArrow(described, schema).orderBy("doc_id").collect()
    held = [row["held"] for row in found]
    count = np.array([len(h) for h in held])
    grade = np.array([row["toxic"] for row in found]) * (1 + np.searchsorted(GRADE_TERMS, count, side="right"))
    _, grade = np.unique(grade, return_inverse=True)
    doc, term = np.repeat(np.arange(len(held)), count), np.concatenate([np.array(h, int) for h in held])
    weights, thresholds = fit_cumulative(doc, term, grade, len(telling))
    return SeverityModel(telling, weights, thresholds)


def score_toxicity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Add ``severity`` (the expected grade) and ``toxic`` (whether grade 1 or more is likelier than not).

    Every other column stays.  A null text is scored as an empty one.
    """
    kept = docs.drop("severity", "toxic")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    text = kept.columns.index("text")

    def scored(batches):
        for batch in batches:
            reach = shared.value.at_least(batch[text])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(reach.sum(1)), pa.array(reach[:, 0] >= 0.5)],
                                             [*batch.schema.names, "severity", "toxic"])

    return kept.mapInArrow(scored, with_fields(kept, "severity double, toxic boolean"))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The expected severity of abusive language in every document."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    model = train_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return score_toxicity(docs, model).select("doc_id", "severity", "toxic")
