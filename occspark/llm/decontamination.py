"""Documents that contain benchmark items, by size-partitioned MinHash containment search.

A long document shares a tiny part of its shingles with a short test item, so whole
signatures of the two hardly ever agree.  Here only the items are sketched: of an item
with ``n`` shingles the ``k`` smallest hashes are kept, where ``k`` depends on ``n`` so
that a document which contains enough of the item must contain at least one of them.
Documents look up their shingles in the sketches; what is found is verified on the words.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from occspark.llm import scan
from occspark.llm.tables import read_table
from occspark.sinks.stage import stored

SHINGLE_WORDS = 5
THRESHOLD = 0.8
#: So many items at most are sent to all tasks at once; more items take more passes.
BLOCK_ITEMS = 20_000

_WORD = re.compile(rb"[0-9a-zA-Z\x80-\xff]+")


def word_shingles(text: str, size: int = SHINGLE_WORDS) -> set[tuple[bytes, ...]]:
    """All runs of ``size`` words in lower case; a shorter text is one shingle, one without words has none."""
    words = _WORD.findall(text.encode())
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def sketch_size(shingles: int, threshold: float) -> int:
    """How many shingles of an item must be looked up to meet one in any document that holds ``threshold`` of them."""
    return shingles - math.ceil(threshold * shingles - 1e-9) + 1


@dataclass
class ItemSketches:
    """Sketch hashes in order, the item of each, the items' ids and words, and how many words the shortest items have."""

    hashes: np.ndarray
    item: np.ndarray
    ids: list[int]
    shingles: list[set]
    maybe: np.ndarray
    short: list[int]


def sketch_items(ids: list[int], texts: list[str], threshold: float = THRESHOLD, size: int = SHINGLE_WORDS) -> ItemSketches:
    column = pc.utf8_lower(pa.array(texts, pa.large_string()))
    hashes, owner = [np.zeros(0, np.uint64)], [np.zeros(0, int)]
    for first, last, raw, at in scan.slices(column):
        item, found = scan.shingles(scan.Words(raw, at), last - first, size)
        for i in range(last - first):
            own = np.unique(found[item == i])
            if len(own):
                hashes.append(own[:sketch_size(len(own), threshold)])
                owner.append(np.full(len(hashes[-1]), first + i))
    hashes, owner = np.concatenate(hashes), np.concatenate(owner)
    order = np.argsort(hashes, kind="stable")
    maybe = np.zeros(1 << 20, bool)
    maybe[hashes >> np.uint64(44)] = True
    held = [word_shingles(t, size) for t in column.to_pylist()]
    short = sorted({len(run) for own in held for run in own} - {size})
    return ItemSketches(hashes[order], owner[order], ids, held, maybe, short)


def contained_items(column: pa.Array, items: ItemSketches, threshold: float = THRESHOLD,
                    size: int = SHINGLE_WORDS) -> list[list[int]]:
    """For each text the ids of the items of which it holds at least ``threshold`` of the shingles.

    An item of fewer than ``size`` words is one shingle, which is looked for among the runs of as many words.
    """
    column = pc.utf8_lower(column.cast(pa.large_string()))
    found: list[list[int]] = [[] for _ in range(len(column))]
    for first, last, raw, at in scan.slices(column):
        words = scan.Words(raw, at)
        doc, shingle = map(np.concatenate, zip(*(scan.shingles(words, last - first, n) for n in (size, *items.short))))
        near = items.maybe[shingle >> np.uint64(44)]
        doc, shingle = doc[near], shingle[near]
        low, high = (np.searchsorted(items.hashes, shingle, side=s) for s in ("left", "right"))
        candidates = {(first + int(d), int(i)) for d, a, b in zip(doc[low < high], low[low < high], high[low < high])
                      for i in items.item[a:b]}
        held, runs = -1, {}
        for d, i in sorted(candidates):
            if d != held:
                held, runs = d, {}
            own = items.shingles[i]
            n = len(next(iter(own)))
            if n not in runs:
                runs[n] = word_shingles(column[d].as_py(), n)
            if len(own & runs[n]) >= threshold * len(own) - 1e-9:
                found[d].append(items.ids[i])
    return found


def with_benchmark_items(docs: DataFrame, benchmark: DataFrame, threshold: float = THRESHOLD,
                         block: int = BLOCK_ITEMS) -> DataFrame:
    """Add ``items``: the ids of the benchmark items that each document contains, in order.

    Words are runs of letters and digits in lower case.  An item of fewer than five
    words is found where all of them stand in a row, an item without words never.
    Null texts contain nothing; every column of ``docs`` stays, but for one named items.
    """
    spark = docs.sparkSession
    asked = benchmark.where(F.col("item_id").isNotNull() & F.col("text").isNotNull()).select(F.col("item_id").cast("long"), "text").distinct()
    blocks = max(1, -(-asked.count() // block))
    # Hash blocks can turn out somewhat larger than the mean.
    asked = stored(asked.withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))), "benchmark-items")
    out = docs.drop("items").withColumn("items", F.array().cast("array<bigint>"))
    names = out.columns
    text, items = names.index("text"), names.index("items")
    for i in range(blocks):
        rows = asked.where(F.col("block") == i).orderBy("item_id", "text").collect()
        sketches = spark.sparkContext.broadcast(sketch_items([r["item_id"] for r in rows], [r["text"] for r in rows], threshold))

        def searched(batches, sketches=sketches):
            for batch in batches:
                now = contained_items(batch[text].cast(pa.large_string()).fill_null(""), sketches.value, threshold)
                both = [sorted({*old, *new}) for old, new in zip(batch[items].to_pylist(), now)]
                yield pa.RecordBatch.from_arrays([*batch.columns[:items], pa.array(both, pa.list_(pa.int64()))], names)

        out = out.mapInArrow(searched, out.schema)
    return out


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the ids of all such items."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    found = with_benchmark_items(docs, read_table(spark, sf_dir, "benchmark"))
    return found.where(F.size("items") > 0).select("doc_id", "items")
