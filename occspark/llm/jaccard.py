"""Documents that share most of their word shingles, joined exactly and grouped.

Two sets with a Jaccard similarity of ``percent`` or more share one of their rarest shingles:
one within the first ``n - ceil(percent * n / 100) + 1`` of each.  Only sets that meet there are
compared.  A hashed bitmap of each set bounds the overlap from above, and pairs that pass are
verified by intersecting the sorted arrays.

Groups of close documents are not compared pair by pair.  Every set is first verified against
one that many of its partners have in common, and what is linked so becomes a component.  Then
sets that meet, but lie in different components, are compared: sorted by size, in tiles, each
with the tiles of similar sizes.  As long as that joins many components, only the closest pair of
each is verified; at last all pairs that remain are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from occspark.llm.components import connected
from occspark.llm.simhash import shingle_hashes
from occspark.llm.tables import read_table, text_or_empty, with_fields
from occspark.operators.sequence import number_within_key
from occspark.sinks.stage import stored

SHINGLE_WORDS = 5
PERCENT = 80
#: Counters of the table that tells common shingles from rare ones; its size does not depend on the data.
CELLS, CELL_PARTS = 1 << 18, 16
#: Sets that meet at one shingle are compared in tiles of so many.
TILE_ROWS = 4096
#: Up to so many wanted ids are broadcast to fetch their texts, more are joined by a shuffle.
BROADCAST_IDS = 1_000_000
#: Rows that a task compares at once, about.
RUN_ROWS = 100_000


def shingle_set(text: str, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted hashes of the distinct shingles; fewer words are one shingle, none give none."""
    return np.unique(shingle_hashes(text, words))


def set_print(shingles: np.ndarray) -> int:
    """64 bits that stand for a whole set."""
    return int(np.uint64(xxhash.xxh3_64_intdigest(shingles)).view(np.int64))


def bitmap(shingles: np.ndarray) -> bytes:
    """One bit a shingle, flipped, in two to four times as many bits as the set has shingles (64 at least).

    Each shingle that only one of two sets has changes one bit, so the bits that differ are
    at most as many as those shingles.  Folding a bitmap in half keeps that true.
    """
    bits = max(64, 2 << (len(shingles) - 1).bit_length())
    odd = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(bool), bitorder="little").tobytes()


def _common_levels(sets: DataFrame) -> np.ndarray:
    """For each cell, how common its shingles are over all documents, in steps of a quarter power of two."""
    def added(batches):
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch["part"].to_pylist(), batch["counts"]):
                own = np.frombuffer(counts.as_buffer(), np.uint32).astype(np.int64)
                total[part] = total[part] + own if part in total else own
        yield pa.RecordBatch.from_pydict({"part": pa.array(list(total), pa.int32()), "counts": pa.array([t.tobytes() for t in total.values()], pa.binary())})

    parts = sets.where("part is not null").select("part", "counts").repartition(CELL_PARTS, "part")
    level = np.zeros((CELL_PARTS, CELLS // CELL_PARTS), np.uint8)
    for row in parts.mapInArrow(added, "part int, counts binary").collect():  # one row for each part of the fixed table
        level[row["part"]] = 4 * np.log2(1 + np.frombuffer(row["counts"], np.int64))
    return level.ravel()


def _sets(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, print and size n of every document's set, and rows with counters of shingles (part, counts)."""
    def made(batches):
        cells = np.zeros(CELLS, np.uint32)
        for batch in batches:
            every = [shingle_set(t.as_py(), words) for t in batch["text"]]
            if every:
                cells += np.bincount((np.concatenate(every) >> np.uint64(40)).astype(np.int64) % CELLS, minlength=CELLS).astype(np.uint32)
            none = pa.nulls(len(every))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([set_print(s) for s in every], pa.int64()), pa.array([len(s) for s in every], pa.int64()),
                 none.cast(pa.int32()), none.cast(pa.binary())], names)
        if cells.any():
            none = pa.nulls(CELL_PARTS)
            yield pa.RecordBatch.from_arrays(
                [none.cast(key_type), none.cast(pa.int64()), none.cast(pa.int64()), pa.array(range(CELL_PARTS), pa.int32()),
                 pa.array([c.tobytes() for c in cells.reshape(CELL_PARTS, -1)], pa.binary())], names)

    texts = docs.select("doc_id", text_or_empty().alias("text"))
    schema = with_fields(texts.select("doc_id"), "print long, n long, part int, counts binary")
    names = schema.names
    key_type = pa.string() if texts.schema["doc_id"].dataType.typeName() == "string" else pa.int64()
    return texts.mapInArrow(made, schema)


def _profiles(docs: DataFrame, level: np.ndarray, words: int, percent: int) -> DataFrame:
    """print, n, bitmap and the rarest shingles of each set that is not empty; copies in one task count once."""
    shared = docs.sparkSession.sparkContext.broadcast(level)

    def made(batches):
        known, common = set(), shared.value
        for batch in batches:
            rows = []
            for text in batch["text"]:
                shingles = shingle_set(text.as_py(), words)
                name = set_print(shingles)
                if not len(shingles) or name in known:
                    continue
                known.add(name)
                rare_first = np.argsort(common[(shingles >> np.uint64(40)).astype(np.int64) % CELLS], kind="stable")
                first = len(shingles) + percent * len(shingles) // -100 + 1
                rows.append((name, len(shingles), bitmap(shingles), shingles[rare_first[:first]].view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64()), pa.array([r[2] for r in rows], pa.binary()),
                 pa.array([r[3] for r in rows], pa.list_(pa.int64()))], ["print", "n", "bits", "rarest"])

    return docs.select(text_or_empty().alias("text")).mapInArrow(made, "print long, n long, bits binary, rarest array<long>")


def _meetings(profiles: DataFrame, percent: int) -> DataFrame:
    """(key, print) for every rarest shingle that another set of similar size has too.

    Rows are dealt by range, so a shingle that very many sets have is spread over tasks.  The
    first and last shingle of a task may go on in the next one and are kept in any case.
    """
    def met(batches):
        held = np.zeros((3, 0), np.int64)
        first = True
        for batch in batches:
            held = np.concatenate([held, np.stack([batch[c].to_numpy() for c in ("key", "n", "print")])], 1)
            open_run = np.searchsorted(held[0], held[0, -1]) if held.size else 0
            if open_run:
                yield kept(held[:, :open_run], first, False)
                held, first = held[:, open_run:], False
        if held.size:
            yield kept(held, first, True)

    def kept(rows, first, last):
        key, n, name = rows[:, np.append(True, (rows[:, 1:] != rows[:, :-1]).any(0))]
        near = (key[1:] == key[:-1]) & (100 * n[:-1] >= percent * n[1:])
        keep = np.append(False, near) | np.append(near, False)
        if first:
            keep |= key == key[0]
        if last:
            keep |= key == key[-1]
        return pa.RecordBatch.from_arrays([pa.array(key[keep]), pa.array(name[keep])], ["key", "print"])

    rows = profiles.select(F.explode("rarest").alias("key"), "n", "print")
    return rows.repartitionByRange("key", "n", "print").sortWithinPartitions("key", "n", "print").mapInArrow(met, "key long, print long")


def _once_per_company(meetings: DataFrame) -> DataFrame:
    """Keep one of the shingles at which exactly the same sets meet, such as those of a shared passage."""
    who = [F.bit_xor(F.xxhash64("print", F.lit(k))).alias(f"who{k}") for k in range(2)]
    company = meetings.groupBy("key").agg(F.count(F.lit(1)).alias("sets"), *who).where("sets > 1")
    return meetings.join(company.groupBy("sets", "who0", "who1").agg(F.min("key").alias("key")).select("key"), "key")


def _fits(n_a: np.ndarray, n_b: np.ndarray, apart: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets of these sizes, with ``apart`` or more shingles that only one of them has, can be similar enough."""
    both = (n_a + n_b - apart) // 2
    return 100 * both >= percent * (n_a + n_b - both)


def _bits_apart(bits: np.ndarray, start: np.ndarray, size: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Bits that differ between bitmaps a and b of one flat array; b's may be longer and is folded."""
    apart = np.zeros(len(a), np.int64)
    shape = size[a] * (1 << 32) + size[b]
    for value in np.unique(shape):
        at = np.flatnonzero(shape == value)
        short, long = int(value >> 32), int(value & 0xFFFFFFFF)
        for part in np.array_split(at, 1 + len(at) * long // 50_000_000):
            left = bits[start[a[part], None] + np.arange(short)]
            right = np.bitwise_xor.reduce(bits[start[b[part], None] + np.arange(long)].reshape(len(part), -1, short), axis=1)
            apart[part] = np.bitwise_count(left ^ right).sum(1, dtype=np.int64)
    return apart


PAIR = ["a", "b", "apart", "of_a", "of_b"]


def _closest(pairs: np.ndarray, component: np.ndarray) -> np.ndarray:
    """Of pairs (a, b, bits apart), the closest one of each component."""
    ends = np.concatenate([component[pairs[0]], component[pairs[1]]])
    order = np.lexsort((np.tile(pairs[2], 2), ends))
    first = order[np.append(True, ends[order][1:] != ends[order][:-1])] if len(order) else order
    return pairs[:, np.unique(first % max(1, pairs.shape[1]))]


def _close_in_tiles(rows: DataFrame, shown: DataFrame, percent: int, closest: bool) -> DataFrame:
    """Pairs (a, b) from different components that meet at a shingle and pass the bound.

    ``rows``: key, print, component, n.  The sets at a key are sorted by size and cut into tiles; a
    tile is compared with itself and with those before it whose sets are large enough.  With
    ``closest``, only the pair with the fewest bits apart of each component is returned.
    """
    numbered = number_within_key(rows, ["key"], ["n", "print"], "place").withColumn("tile", F.floor((F.col("place") - 1) / TILE_ROWS)).drop("place")
    tiles = numbered.groupBy("key", "tile").agg(F.min("n").alias("low"), F.max("n").alias("high"))
    before = tiles.select("key", F.col("tile").alias("other"), F.col("high").alias("most"))
    couples = tiles.join(before, "key").where((F.col("other") <= F.col("tile")) & (100 * F.col("most") >= percent * F.col("low"))).select("key", "tile", "other")
    upper = numbered.join(couples, ["key", "tile"]).withColumn("side", F.lit(1))
    lower = numbered.withColumnRenamed("tile", "other").join(couples.where("other < tile"), ["key", "other"]).withColumn("side", F.lit(0))
    columns = ["key", "tile", "other", "n", "print", "side", "component", "bits"]
    dealt = upper.unionByName(lower).join(shown.select("print", "bits"), "print").select(columns).repartition("key", "tile", "other").sortWithinPartitions(*columns[:6])

    def pairs(table: pa.Table) -> pa.RecordBatch:
        key, tile, other, n, name, side, component = (table[c].to_numpy() for c in columns[:7])
        flat = table["bits"].to_pylist()
        size = np.array([len(x) for x in flat], np.int64)
        bits, start = np.frombuffer(b"".join(flat), np.uint8), np.cumsum(size) - size
        run = np.cumsum(np.append(0, (np.diff(key) != 0) | (np.diff(tile) != 0) | (np.diff(other) != 0)))
        found, at, step = [], np.arange(len(run)), 1
        while len(at := at[at + step < len(run)]) and len(at := at[(run[at] == run[at + step]) & (100 * n[at] >= percent * n[at + step])]):
            a = at[(component[at] != component[at + step]) & ((tile[at] == other[at]) | (side[at] != side[at + step]))]
            apart = _bits_apart(bits, start, size, a, a + step)
            found.append(np.stack([a, a + step, apart])[:, _fits(n[a], n[a + step], apart, percent)])
            step += 1
            if closest and sum(f.shape[1] for f in found) > 4 * len(run):
                found = [_closest(np.concatenate(found, 1), component)]
        a, b, apart = _closest(np.concatenate(found, 1), component) if closest and found else np.concatenate([np.zeros((3, 0), int), *found], 1)
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (
            np.minimum(name[a], name[b]), np.maximum(name[a], name[b]), apart, component[a], component[b])], PAIR)

    def compared(batches):
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch)
            if size >= RUN_ROWS:
                table = pa.Table.from_batches(held)
                last = np.ones(size, bool)
                for c in columns[:3]:
                    last &= table[c].to_numpy() == table[c][-1].as_py()
                if cut := int(np.argmax(last)):  # the last tiles may go on in the next batch
                    yield pairs(table.slice(0, cut))
                held, size = table.slice(cut).to_batches(), size - cut
        if size:
            yield pairs(pa.Table.from_batches(held))

    pairs_found = dealt.mapInArrow(compared, ", ".join(f"{c} long" for c in PAIR))
    if not closest:
        return pairs_found.select("a", "b").distinct()
    ends = pairs_found.select(F.explode(F.array("of_a", "of_b")).alias("component"), F.struct("apart", "a", "b").alias("pair"))
    return ends.groupBy("component").agg(F.min("pair").alias("pair")).select("pair.a", "pair.b").distinct()


def _bounded(pairs: DataFrame, shown: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose sizes and bitmaps do not rule them out."""
    def fitting(batches):
        for batch in batches:
            n = np.concatenate([batch["n_a"].to_numpy(), batch["n_b"].to_numpy()])
            flat = batch["bits_a"].to_pylist() + batch["bits_b"].to_pylist()
            size = np.array([len(x) for x in flat], np.int64)
            a, b = np.arange(len(batch)), np.arange(len(batch)) + len(batch)
            a, b = np.where(n[a] <= n[b], a, b), np.where(n[a] <= n[b], b, a)
            apart = _bits_apart(np.frombuffer(b"".join(flat), np.uint8), np.cumsum(size) - size, size, a, b)
            yield batch.select(["a", "b"]).filter(pa.array(_fits(n[a], n[b], apart, percent)))

    for side in "ab":
        pairs = pairs.join(shown.select(F.col("print").alias(side), F.col("n").alias(f"n_{side}"), F.col("bits").alias(f"bits_{side}")), side)
    return pairs.select("a", "b", "n_a", "n_b", "bits_a", "bits_b").mapInArrow(fitting, "a long, b long")


def _verified(pairs: DataFrame, docs: DataFrame, sets: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of the pairs (a, b) of sets whose sorted shingles overlap enough."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("print")).distinct()
    owners = stored(sets.join(wanted, "print").groupBy("print").agg(F.min("doc_id").alias("owner")), "compared-sets")
    if owners.count() <= BROADCAST_IDS:
        owners = F.broadcast(owners)
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(owners, F.col("doc_id").eqNullSafe(F.col("owner"))).select("print", "text")

    def arrays(batches):
        for batch in batches:
            every = [shingle_set(t.as_py(), words) for t in batch["text"]]
            right = np.array([set_print(s) == p for s, p in zip(every, batch["print"].to_pylist())], bool)  # an id may have several texts
            yield pa.RecordBatch.from_arrays([batch["print"].filter(pa.array(right)), pa.array([s.tobytes() for s, r in zip(every, right) if r], pa.binary())], ["print", "shingles"])

    def overlapping(batches):
        for batch in batches:
            keep = []
            for left, right in zip(batch["left"], batch["right"]):
                left, right = np.frombuffer(left.as_buffer(), np.uint64), np.frombuffer(right.as_buffer(), np.uint64)
                both = len(np.intersect1d(left, right, assume_unique=True))
                keep.append(100 * both >= percent * (len(left) + len(right) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    shingles = stored(texts.mapInArrow(arrays, "print long, shingles binary"), "compared-shingles")
    joined = (pairs.join(shingles.select(F.col("print").alias("a"), F.col("shingles").alias("left")), "a")
              .join(shingles.select(F.col("print").alias("b"), F.col("shingles").alias("right")), "b"))
    return joined.select("a", "b", "left", "right").mapInArrow(overlapping, "a long, b long").distinct()


def similar_documents(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """One row for each row of ``docs``: doc_id, n_shingles and component_id.

    Two documents are linked when their sets of distinct shingles share ``percent`` in a hundred
    of their union.  ``component_id`` is the smallest doc_id that can be reached over links, the
    document itself included.  A text of fewer words than a shingle has one shingle.  Null texts
    and those without words have none and are linked with nothing.  Rows without a doc_id take
    part; a group of such rows only has no component_id.  Repeated ids are separate documents.
    """
    every = stored(_sets(docs, words), "shingle-sets")
    sets = every.where("part is null").select("doc_id", "print", "n")
    profiles = stored(_profiles(docs, _common_levels(every), words, percent), "set-profiles")
    meetings = stored(_once_per_company(stored(_meetings(profiles, percent), "set-meetings")), "set-companies")
    shown = profiles.groupBy("print").agg(F.first("n").alias("n"), F.first("bits").alias("bits"))

    # Each set is compared with the one that it meets most often among those that stand first at a shingle.
    first = meetings.groupBy("key").agg(F.min("print").alias("b"), F.max("print").alias("last")).where("b < last").select("key", "b")
    often = meetings.join(first, "key").where("print <> b").groupBy(F.col("print").alias("a"), "b").count()
    stars = often.groupBy("a").agg(F.max_by("b", F.struct("count", "b")).alias("b"))
    stars = stored(_bounded(stars, shown, percent), "set-stars")
    links = stored(_verified(stars, docs, sets, words, percent), "set-links")

    closest = True
    while True:
        grouped = connected(links).withColumnRenamed("node", "print")
        named = meetings.join(grouped, "print", "left").withColumn("component", F.coalesce("component", "print"))
        named = stored(named, "set-components")
        apart = named.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("key")
        close = _close_in_tiles(named.join(apart, "key").join(shown.select("print", "n"), "print"), shown, percent, closest)
        close = stored(close, "set-pairs")
        more = stored(_verified(close, docs, sets, words, percent), "set-links")
        links = links.unionByName(more)
        if not closest:
            break
        closest = 4 * more.count() > close.count()

    sizes = sets.groupBy("print").agg(F.min("doc_id").alias("least"))
    groups = connected(links).withColumnRenamed("node", "print")
    known = sizes.join(groups, "print", "left").withColumn("component", F.coalesce("component", "print"))
    smallest = known.groupBy("component").agg(F.min("least").alias("component_id"))
    named = known.join(smallest, "component").select("print", "component_id")
    return (sets.join(named, "print")
            .select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")))


def document_overlaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number of shingles and group of similar documents of every document."""
    return similar_documents(read_table(spark, sf_dir, "documents"))
