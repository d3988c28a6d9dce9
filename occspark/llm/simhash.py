"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Two fingerprints of 64 bits that differ in at most ``2 * s - 1`` bits agree, in one of
``s`` segments, but for one bit at most.  So each distinct fingerprint is indexed under
every variant of every segment with one bit left out; fingerprints that share a variant
are compared in full, and links become components.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from occspark.llm.components import connected, local_roots
from occspark.llm.tables import read_table, text_or_empty, with_fields
from occspark.sinks.stage import stored

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
#: Index rows of one task, about.
TASK_ROWS = 2_000_000
#: Sorted index rows that are compared at once, at least.
RUN_ROWS = 200_000

_LANES = np.uint64(0x0101010101010101)


def shingle_hashes(text: str, words: int = SHINGLE_WORDS) -> np.ndarray:
    """XXH64 of each run of ``words`` words, joined by spaces; fewer words are one shingle, none give none."""
    found = text.encode().lower().split()
    if not found:
        return np.zeros(0, np.uint64)
    joined, hashed = b" ".join(found), xxhash.xxh64_intdigest
    ends = np.cumsum([len(w) + 1 for w in found])
    starts = [0, *ends[:-1].tolist()]
    ends = (ends - 1)[min(words, len(found)) - 1:].tolist()
    return np.fromiter((hashed(joined[a:b], SEED) for a, b in zip(starts, ends)), np.uint64, len(ends))


def fingerprints(hashes: list[np.ndarray]) -> np.ndarray:
    """For each array, the bits that are set in over half of its values."""
    count = np.array([len(h) for h in hashes])
    votes = np.zeros((len(hashes), 64), np.int64)
    if count.sum():
        every = np.concatenate(hashes)
        # Eight counters of a byte each stand side by side in a word, so sums run over 255 values at most.
        first = np.concatenate([[0], np.cumsum(count)])
        starts = np.concatenate([np.arange(a, b, 255) for a, b in pairwise(first.tolist())])
        owner = np.searchsorted(first, starts, side="right") - 1
        for bit in range(8):
            sums = np.add.reduceat((every >> np.uint64(bit)) & _LANES, starts).view(np.uint8).reshape(-1, 8)
            for byte in range(8):
                votes[:, 8 * byte + bit] = np.bincount(owner, sums[:, byte], len(hashes))
    bits = votes * 2 > count[:, None]
    return np.packbits(bits, axis=1, bitorder="little").view(np.uint64).ravel()


def with_fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fingerprint (as a signed long) of every row; without words the fingerprint is zero."""
    def marked(batches):
        for batch in batches:
            prints = fingerprints([shingle_hashes(t.as_py(), words) for t in batch["text"]])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints.view(np.int64))], ["doc_id", "print"])

    texts = docs.select("doc_id", text_or_empty().alias("text"))
    return texts.mapInArrow(marked, with_fields(texts.select("doc_id"), "print long"))


def _segments(max_bits: int) -> list[range]:
    edges = np.linspace(0, 64, max_bits // 2 + 2).astype(int)
    return [range(a, b) for a, b in pairwise(edges.tolist())]


def _variants(prints: DataFrame, max_bits: int) -> DataFrame:
    """Each fingerprint under every segment with one bit left out."""
    def indexed(batches):
        for batch in batches:
            prints = batch["print"].to_numpy(zero_copy_only=False)
            for k, segment in enumerate(_segments(max_bits)):
                mask = np.uint64(sum(1 << bit for bit in segment))
                for bit in segment:
                    left = prints.view(np.uint64) & mask & ~np.uint64(1 << bit)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(left.view(np.int64)), pa.array(np.full(len(left), bit, np.int32)), batch["print"]],
                        ["variant", "bit", "print"])

    return prints.select("print").mapInArrow(indexed, "variant long, bit int, print long")


def _close(runs: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of positions in the same run whose fingerprints differ in at most ``max_bits`` bits.

    Runs are sorted; distance 1, 2, ... within them is compared for all runs at once.
    Of the links found at one distance, those within a component that is known are left out.
    """
    a, b = np.zeros(0, int), np.zeros(0, int)
    at, step = np.arange(len(runs)), 1
    while len(at := at[at + step < len(runs)]) and len(at := at[runs[at] == runs[at + step]]):
        near = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= max_bits]
        a, b = np.concatenate([a, near]), np.concatenate([b, near + step])
        if len(a) > 4 * len(runs):
            root = local_roots(len(runs), a, b)
            a = np.flatnonzero(root != np.arange(len(root)))
            b = root[a]
        step += 1
    return a, b


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints (column print) within ``max_bits`` bits.

    Groups of close fingerprints are linked as a tree, not in all pairs.
    """
    def tree(columns: np.ndarray) -> pa.RecordBatch:
        variant, bit, value = columns
        runs = np.cumsum(np.append(0, (variant[1:] != variant[:-1]) | (bit[1:] != bit[:-1])))
        a, b = _close(runs, value.view(np.uint64), max_bits)
        nodes, at = np.unique(value[np.concatenate([a, b])], return_inverse=True)
        root = local_roots(len(nodes), at[:len(a)], at[len(a):])
        moved = np.flatnonzero(root != np.arange(len(root)))
        return pa.RecordBatch.from_arrays([pa.array(nodes[moved]), pa.array(nodes[root[moved]])], ["a", "b"])

    def linked(batches):
        held, size = [], 0
        for batch in batches:
            held.append(np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns]))
            size += len(batch)
            if size >= RUN_ROWS:
                columns = np.concatenate(held, 1)
                # The last run may go on in the next batch.
                open_run = int(np.argmax((columns[0] == columns[0, -1]) & (columns[1] == columns[1, -1])))
                if open_run:
                    yield tree(columns[:, :open_run])
                held, size = [columns[:, open_run:]], 0
        if held:
            yield tree(np.concatenate(held, 1))

    variants = _variants(prints, max_bits)
    tasks = max(int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions")), 64 * prints.count() // TASK_ROWS)
    grouped = variants.repartition(tasks, "variant", "bit").sortWithinPartitions("variant", "bit")
    return grouped.mapInArrow(linked, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row for each row of ``docs``: doc_id, fingerprint (16 hex digits) and component_id.

    ``component_id`` is the smallest doc_id that can be reached over fingerprints that
    differ in at most ``max_bits`` bits, the document itself included.  Null and empty
    texts share the fingerprint zero and are linked like any others.
    """
    marked = stored(with_fingerprints(docs, words), "fingerprints")
    distinct = stored(marked.groupBy("print").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    groups = connected(near_links(distinct, max_bits)).withColumnRenamed("node", "print")
    known = (distinct.join(groups, "print", "left").withColumn("component", F.coalesce("component", "print")))
    smallest = known.groupBy("component").agg(F.min("first").alias("component_id"))
    named = known.join(smallest, "component").select("print", "component_id")
    return (marked.join(named, "print")
            .select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"))


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, sf_dir, "documents"))
