"""Removal of passages that occur more than once anywhere in a corpus, by suffix arrays.

A passage is repeated if ``length`` bytes that start at one place also start at another.
Suffix arrays of shards find the repeats:

1. Each text is marked at the smallest hashes among its windows, so two equal passages
   are marked alike.  Text none of whose marks recurs cannot be repeated and needs no sorting.
2. Texts with recurring marks go to shards, texts with the same smallest mark to the same
   one; where a mark is too frequent for one shard, its texts are spread over several.
3. Each shard sorts its suffixes; neighbours that share ``length`` bytes are repeats.
4. Marks that more than one shard holds show which passages other shards may repeat.  Shards
   exchange sorted fingerprints of those only, and look up by binary search which are shared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from occspark.llm import scan
from occspark.llm.suffixes import common_prefixes, suffix_array
from occspark.llm.tables import read_table, text_or_empty
from occspark.sinks.stage import stored

LENGTH = 400
#: Bytes of text in a shard, about.
SHARD_BYTES = 700_000
#: A longer repeated stretch of one text is sorted in overlapping pieces of so many bytes.
PIECE_BYTES = 500_000


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each window of ``width`` values."""
    out, size = values, 1
    while 2 * size <= width:
        out, size = np.minimum(out[:-size], out[size:]), 2 * size
    return out if size == width else np.minimum(out[:len(values) - width + 1], out[width - size:])


def marks(raw: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of half-length strings such that every ``length`` bytes hold one, chosen by content alone."""
    if len(raw) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    size = length // 2
    width, at = length - size + 1, np.arange(len(raw) - size + 1)
    hashes = scan.span_hashes(scan.prefix_sums(raw), at, at + size)
    least = np.pad(_smallest(hashes, width), width - 1)
    # A place is the smallest of some window if no window around it has only smaller minima.
    chosen = np.flatnonzero(hashes == ~_smallest(~least, width))
    return chosen, hashes[chosen]


def _runs(places: np.ndarray) -> list[tuple[int, int]]:
    """First and last index of each run of consecutive numbers."""
    if not len(places):
        return []
    cut = np.flatnonzero(np.diff(places) != 1)
    return list(zip(np.append(0, cut + 1).tolist(), np.append(cut, len(places) - 1).tolist()))


def _marked(docs: DataFrame, length: int) -> DataFrame:
    """The marks of every text: doc_id, at, mark."""
    def found(batches):
        for batch in batches:
            for first, last, raw, at in scan.slices(batch["text"]):
                each = [marks(raw[a:b], length) for a, b in zip(at, at[1:])]
                rows = np.repeat(np.arange(first, last), [len(m) for m, _ in each])
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(rows)), pa.array(np.concatenate([m for m, _ in each])),
                     pa.array(np.concatenate([h for _, h in each]).view(np.int64))], ["doc_id", "at", "mark"])

    return docs.mapInArrow(found, "doc_id long, at long, mark long")


def _stretches(raw: np.ndarray, at: np.ndarray, length: int):
    """Yield (first byte, bytes) of the stretches in which a string of ``length`` bytes holds one of the marks ``at``."""
    low = np.maximum(np.sort(at) + length // 2 - length, 0)
    high = np.minimum(np.sort(at), len(raw) - length)
    new = np.append(True, low[1:] > high[:-1] + 1)
    for low, high in zip(low[new].tolist(), high[np.append(new[1:], True)].tolist()):
        for start in range(low, high + 1, PIECE_BYTES):
            yield start, raw[start:min(start + PIECE_BYTES - 1, high) + length]


def _cut(texts: DataFrame, length: int) -> DataFrame:
    """The stretches of texts around their marks; ``shared`` lists marks of other shards, from the first byte on."""
    def cut(batches):
        for batch in batches:
            rows = []
            for doc, text, shard, at, shared in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "shard", "at", "shared"))):
                shared = np.sort(np.array(shared, np.int64))
                for start, piece in _stretches(np.frombuffer(text.encode(), np.uint8), np.array(at), length):
                    a, b = np.searchsorted(shared, [start, start + len(piece) - length // 2 + 1])
                    rows.append((shard, doc, start, piece.tobytes(), (shared[a:b] - start).tolist()))
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)

    schema = pa.schema([("shard", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int64()), ("piece", pa.binary()), ("shared", pa.list_(pa.int64()))])
    return texts.mapInArrow(cut, "shard long, doc_id long, start long, piece binary, shared array<long>")


_SORTED = pa.schema([("shard", pa.int64()), ("part", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int64()), ("stop", pa.int64()), ("prints", pa.binary())])


def _by_shard(batches, key: str = "shard"):
    """Yield (key, its rows as a dict of lists) from batches that are sorted by the key."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
        for a, b in zip(cuts, cuts[1:]):
            if held and held[0][key][0].as_py() != keys[a]:
                yield held[0][key][0].as_py(), pa.Table.from_batches(held).to_pydict()
                held = []
            if b > a:
                held.append(batch.slice(a, b - a))
    if held:
        yield held[0][key][0].as_py(), pa.Table.from_batches(held).to_pydict()


def _sort_shard(shard: int, docs: list, starts: list, pieces: list, shared: list, length: int, parts: int) -> list[tuple]:
    """Repeats inside a shard, and fingerprints of what other shards may hold.

    Rows with ``stop`` are repeated spans.  Rows with ``start`` and no ``stop`` are runs
    of strings that are not repeated here, one fingerprint for each.  Rows with ``part``
    are all different fingerprints that other shards need, sorted, in ranges.
    """
    text = np.frombuffer(b"".join(pieces), np.uint8)
    base = np.cumsum([0, *map(len, pieces)])
    order = suffix_array(text)
    alike = np.cumsum(common_prefixes(text, order, length) < length)
    whole, elsewhere = np.zeros(len(text), bool), np.zeros(len(text), bool)
    for at, end, marked in zip(base, base[1:], shared):
        whole[at:end - length + 1] = True
        for mark in marked:
            elsewhere[at + max(0, mark + length // 2 - length):min(at + mark, end - length) + 1] = True
    twice = np.zeros(len(text), bool)
    twice[order] = np.bincount(alike, whole[order])[alike] > 1
    twice &= whole
    prints = np.zeros(len(text), np.uint64)
    asked = np.flatnonzero(elsewhere)
    prints[asked] = scan.span_hashes(scan.prefix_sums(text), asked, asked + length)
    rows = []
    for chosen, known in ((twice, True), (elsewhere & ~twice, False)):
        places = np.flatnonzero(chosen)
        # Pieces follow each other, but the last bytes of each begin no whole string, so no run spans two.
        for a, b in _runs(places):
            i = int(np.searchsorted(base, places[a], side="right")) - 1
            start = starts[i] + int(places[a] - base[i])
            rows.append((shard, None, docs[i], start, start + b - a + length if known else None,
                         None if known else prints[places[a]:places[b] + 1].tobytes()))
    sent = np.unique(prints[asked])
    edges = np.searchsorted(sent, _edges(parts))
    rows += [(shard, i, None, None, None, sent[a:b].tobytes()) for i, (a, b) in enumerate(zip(edges, [*edges[1:], len(sent)])) if b > a]
    return rows


def _edges(parts: int) -> np.ndarray:
    """The smallest fingerprint of each of ``parts`` equal ranges."""
    return np.array([i * 2**64 // parts for i in range(parts)], np.uint64)


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * len(_SORTED), _SORTED)], schema=_SORTED)


def repeated_spans(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """Spans (doc_id, start, stop) whose every byte lies in ``length`` bytes that also start elsewhere.

    ``texts`` has doc_id and text without nulls.  Spans may overlap.  Texts that are
    equal as a whole are repeated throughout; one of them stands for all in the search.
    """
    spark = texts.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    named = stored(texts.select("doc_id", F.md5("text").alias("same"), F.octet_length("text").cast("long").alias("size")).where(F.col("size") >= length), "texts")
    groups = stored(named.groupBy("same").agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies")), "equal-texts")
    copied = (named.join(groups.where("copies > 1").select("same"), "same", "left_semi")
              .select("doc_id", F.lit(0).cast("long").alias("start"), F.col("size").alias("stop")))

    marked = stored(_marked(texts, length).join(groups.select("doc_id"), "doc_id", "left_semi"), "marks")
    # Counts are stored before they are joined back: a frequent mark is then split over tasks.
    recurring = stored(marked.groupBy("mark").count().where("count > 1").select("mark"), "frequent-marks")
    marked = stored(marked.join(recurring, "mark"), "recurring-marks")
    homes = marked.groupBy("doc_id").agg(F.min("mark").alias("home"), F.count(F.lit(1)).alias("n"))
    homes = stored(homes, "homes")
    of_shard = 4 * SHARD_BYTES // length
    shards = max(1, (homes.agg(F.sum("n")).first()[0] or 0) // of_shard)
    spread = homes.groupBy("home").agg(F.ceil(F.sum("n") / of_shard).alias("spread"))
    placed = homes.join(spread, "home").select("doc_id", F.pmod(F.xxhash64("home", F.pmod(F.xxhash64("doc_id"), "spread")), F.lit(shards)).alias("shard"))
    marked = stored(marked.join(placed, "doc_id"), "placed-marks")
    shared = stored(marked.groupBy("mark").agg((F.min("shard") != F.max("shard")).alias("shared")), "shared-marks")
    wanted = (marked.join(shared, "mark").groupBy("doc_id", "shard")
              .agg(F.collect_list("at").alias("at"), F.collect_list(F.when(F.col("shared"), F.col("at"))).alias("shared")))

    pieces = _cut(texts.join(wanted, "doc_id"), length)
    parts = max(tasks, shards // 16)

    def sort(batches):
        for shard, rows in _by_shard(batches):
            yield _rows(_sort_shard(shard, rows["doc_id"], rows["start"], rows["piece"], rows["shared"], length, parts))

    fields = "shard long, part long, doc_id long, start long, stop long, prints binary"
    found = stored(pieces.repartition(max(tasks, shards), "shard").sortWithinPartitions("shard", "doc_id", "start").mapInArrow(sort, fields), "sorted-shards")

    def exchange(batches):
        for part, rows in _by_shard(batches, "part"):
            own = [np.frombuffer(p, np.uint64) for p in rows["prints"]]
            every = np.sort(np.concatenate(own))
            both = np.unique(every[1:][every[1:] == every[:-1]])
            if len(both):
                held = [p[both[np.minimum(np.searchsorted(both, p), len(both) - 1)] == p] for p in own]
                yield _rows([(shard, part, None, None, None, p.tobytes()) for shard, p in zip(rows["shard"], held) if len(p)])

    both = found.where("part is not null").repartition(parts, "part").sortWithinPartitions("part", "shard").mapInArrow(exchange, fields)

    def look_up(batches):
        for shard, rows in _by_shard(batches):
            known = np.sort(np.concatenate([np.zeros(0, np.uint64), *(np.frombuffer(p, np.uint64) for p, part in zip(rows["prints"], rows["part"]) if part is not None)]))
            if not len(known):
                continue
            out = []
            for doc, start, prints, part in zip(rows["doc_id"], rows["start"], rows["prints"], rows["part"]):
                if part is None:
                    prints = np.frombuffer(prints, np.uint64)
                    hit = np.flatnonzero(known[np.minimum(np.searchsorted(known, prints), len(known) - 1)] == prints)
                    out += [(shard, None, doc, start + int(hit[a]), start + int(hit[b]) + length, None) for a, b in _runs(hit)]
            yield _rows(out)

    open_runs = found.where("part is null and stop is null")
    met = open_runs.unionByName(both).repartition(max(tasks, shards // 4), "shard").sortWithinPartitions("shard").mapInArrow(look_up, fields)
    spans = found.where("stop is not null").unionByName(met).select("doc_id", "start", "stop")
    return spans.unionByName(copied)


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """One row for each row of ``docs``: doc_id, n_bytes, spans (removed, in order, apart) and kept (the other bytes).

    Texts are taken as UTF-8 bytes and a null text as empty.  A byte is removed if it
    lies in any ``length`` bytes that also start elsewhere in the corpus, overlaps and
    the same text included.  Repeated rows are copies of each other.  Rows without a
    doc_id take part like others, and different texts under one doc_id are separate documents.
    """
    # Ids can be missing or repeated, so a row is known by a hash of its id and text.
    texts = docs.select("doc_id", text_or_empty().alias("text")).withColumn("row", F.xxhash64("doc_id", "text"))
    spans = (repeated_spans(texts.select(F.col("row").alias("doc_id"), "text"), length)
             .groupBy(F.col("doc_id").alias("row")).agg(F.collect_list(F.struct("start", "stop")).alias("found")))

    def removed(batches):
        for batch in batches:
            rows = []
            for doc, text, found in zip(batch["doc_id"].to_pylist(), batch["text"], batch["found"].to_pylist()):
                text, spans, kept, at = text.as_py().encode(), [], [], 0
                for start, stop in sorted((s["start"], s["stop"]) for s in found or ()):
                    if spans and start <= spans[-1]["stop"]:
                        spans[-1]["stop"] = max(stop, spans[-1]["stop"])
                    else:
                        spans.append({"start": start, "stop": stop})
                for span in spans:
                    kept.append(text[at:span["start"]])
                    at = span["stop"]
                rows.append({"doc_id": doc, "n_bytes": len(text), "spans": spans, "kept": b"".join([*kept, text[at:]])})
            yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("spans", pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))), ("kept", pa.binary())])
    return texts.join(spans, "row", "left").select("doc_id", "text", "found").mapInArrow(removed, "doc_id long, n_bytes long, spans array<struct<start:long,stop:long>>, kept binary")


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document what its repeated passages of 400 bytes or more take up, and a checksum of the rest."""
    found = without_repeats(read_table(spark, sf_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["stop"] - s["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))
