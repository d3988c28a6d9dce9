"""Repeated lines across documents, exact or within a few edits.

A line that recurs, in other documents or in its own, is removed everywhere but at its
first place.  Documents whose texts are equal as a whole count as one: all of them lose
the same lines, and they are left for the removal of duplicate documents.

Lines within a few edits are found by a segment join; how many edits are allowed grows with
the length of the line.  A line is cut into one segment more than it may have edits; a second
line that close must hold one of them unchanged, at a place that the two lengths allow.
Segments and the matching substrings meet in an equality join, and the edit distance is
worked out for what it finds.  A line has many more substrings than segments, so those that no
segment equals are left out before the join, by a bitmap of bounded size.  Where very many lines
meet at a segment, those close to the first one are taken out before the others are compared.
Everything is expressed in DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from occspark.llm.tables import read_table
from occspark.sinks.stage import stored

#: Shorter lines count as repeated only if they are equal.
MIN_CHARS = 20
#: Up to so many line hashes are sent to all tasks; more are joined by a shuffle.
BROADCAST_HASHES = 500_000
#: The bitmap that marks the segments of all lines has a word of 64 bits for every four of them, up to so
#: many words.  Beyond that more substrings reach the join, but none is ever lost.
MOST_WORDS = 1 << 22
#: No string is so long that more edits are allowed.
MOST_EDITS = 27
#: From so many lines at a segment on, by the mean over lines, those close to the first one are taken out first, in so many rounds at most.
CROWDED, LEADER_ROUNDS = 8, 3


def _occurrences(docs: DataFrame) -> DataFrame:
    """Each line that is not blank: doc_id, body (a hash of the whole text), pos, line (trimmed) and hash."""
    # A single space may stay as it is, so only other runs of white space are replaced, and most texts have none.
    blanks = reduce(Column.__or__, (F.contains("text", F.lit(blank)) for blank in ("  ", "\t", "\r", "\f", "\v")))
    lines = F.split(F.when(blanks, F.regexp_replace("text", r"[^\S\n]+", " ")).otherwise(F.col("text")), "\n")
    return (docs.where("text is not null").select("doc_id", F.xxhash64("text").alias("body"), F.posexplode(lines).alias("pos", "line"))
            .withColumn("line", F.trim("line")).where("line <> ''").withColumn("hash", F.xxhash64("line")))


def allowed_edits(length: Column) -> Column:
    """One edit from ``MIN_CHARS`` characters on, and one more each time the length doubles."""
    return F.when(length >= MIN_CHARS, F.length(F.bin((length - length % MIN_CHARS) / MIN_CHARS))).otherwise(0)


def _searches(spark: SparkSession) -> DataFrame:
    """Where to look for segments, by the number of edits: how much shorter the other line is, which part, how far it moved."""
    edits, shorter, part = F.col("edits"), F.col("shorter"), F.col("part")
    # Edits before and after the segment bound how far it can have moved.
    moves = F.sequence(F.greatest(-part, shorter - (edits - part)), F.least(part, shorter + edits - part))
    return (spark.range(1, MOST_EDITS + 1).select(F.col("id").cast("int").alias("edits"))
            .withColumn("shorter", F.explode(F.sequence(F.lit(0), edits)))
            .withColumn("part", F.explode(F.sequence(F.lit(0), edits))).withColumn("move", F.explode(moves)))


def _segment_key(length: Column, edits: Column, part: Column, move: Column) -> Column:
    """Hash of the substring of ``wide`` that equals segment ``part`` of a line of ``length``, moved by ``move``.

    ``wide`` is the line in UTF-32, where the place of a character is known without counting.
    """
    parts = edits + 1
    long_from = parts - length % parts
    size = ((length - length % parts) / parts).cast("int")
    start = size * part + F.greatest(part - long_from, F.lit(0)) + move
    size = size + F.when(part >= long_from, 1).otherwise(0)
    return F.xxhash64(length, part, F.substring(F.col("wide"), 4 * start + 1, 4 * size))


def _segments(lines: DataFrame, allowed: Callable[[Column], Column]) -> DataFrame:
    """key and hash: the segments of each line."""
    lines = lines.select("hash", F.encode("line", "UTF-32").alias("wide"), F.length("line").alias("length")).withColumn("edits", allowed(F.col("length")))
    parts = lines.where("edits > 0").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("edits"))))
    return parts.select(_segment_key(F.col("length"), F.col("edits"), F.col("part"), F.lit(0)).alias("key"), "hash")


def _substrings(lines: DataFrame, allowed: Callable[[Column], Column]) -> DataFrame:
    """key and hash: substrings of each line that may be a segment of a line as long or shorter, its own segments left out."""
    lines = lines.select("hash", F.encode("line", "UTF-32").alias("wide"), F.length("line").alias("length")).where(allowed(F.col("length")) > 0)
    # Edits are worked out once for each length that the other line may have, not for each substring.
    lines = (lines.withColumn("shorter", F.explode(F.sequence(F.lit(0), allowed(F.col("length")))))
             .withColumn("length", F.col("length") - F.col("shorter")).withColumn("edits", allowed(F.col("length"))))
    searches = _searches(lines.sparkSession).where("shorter > 0 or move <> 0")
    return (lines.join(F.broadcast(searches), ["edits", "shorter"])
            .select(_segment_key(F.col("length"), F.col("edits"), F.col("part"), F.col("move")).alias("key"), "hash"))


# Three bits of one word stand for a key.  Words are kept in blocks, so that a task looks up one of few rows.
_MARK = "shiftleft(1L, cast(key & 63 as int)) | shiftleft(1L, cast((key >>> 6) & 63 as int)) | shiftleft(1L, cast((key >>> 12) & 63 as int))"


def _only_marked(keys: DataFrame, marks: DataFrame) -> DataFrame:
    """Those of ``keys`` whose bits are set by keys of ``marks``, and a few others."""
    size = min(MOST_WORDS, max(512, 1 << (marks.count() // 4).bit_length()))
    word = f"(key >>> 32) & {size - 1}"
    words = keys.sparkSession.range(size).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("bits"))
    words = words.unionByName(marks.select(F.expr(word).alias("word"), F.expr(_MARK).alias("bits")))
    blocks = (words.groupBy("word").agg(F.bit_or("bits").alias("bits")).groupBy(F.expr("word >> 9").alias("block"))
              .agg(F.transform(F.sort_array(F.collect_list(F.struct("word", "bits"))), lambda w: w["bits"]).alias("words")))
    marked = f"get(words, cast((key >>> 32) & 511 as int)) & ({_MARK}) = ({_MARK})"
    return keys.withColumn("block", F.expr(f"({word}) >> 9")).join(F.broadcast(blocks), "block").where(marked).select("key", "hash")


def _without_beginning(lines: Column) -> Column:
    """``lines`` (a struct of a and b) reversed, without most of what both begin with."""
    def shorter(now: Column, size: Column) -> Column:
        rest = F.struct(F.substring(now["a"], size + 1, F.length(now["a"])).alias("a"), F.substring(now["b"], size + 1, F.length(now["b"])).alias("b"))
        return F.when(F.left(now["a"], size) == F.left(now["b"], size), rest).otherwise(now)

    # Equal pieces are taken off, each half as long as the one before.
    halves = F.transform(F.sequence(F.greatest(F.length(F.bin(F.length(lines["a"]))) - 1, F.lit(4)), F.lit(4), F.lit(-1)), lambda i: F.pow(F.lit(2), i).cast("int"))
    return F.aggregate(halves, lines, shorter, lambda left: F.struct(F.reverse(left["a"]).alias("a"), F.reverse(left["b"]).alias("b")))


def _marked_lines(lines: DataFrame) -> DataFrame:
    """``lines`` with length and bits that tell which characters, and which pairs of neighbours, stand there an odd number of times.

    An edit changes two of the bits of characters at most, and four of the bits of pairs.
    """
    lines = lines.select("hash", "line", F.length("line").alias("length"), F.split("line", "").alias("each"))
    lines = lines.withColumn("next", F.expr("transform(slice(each, 1, length - 1), (c, i) -> xxhash64(c, get(each, i + 1)))"))
    chars = F.expr("aggregate(each, 0L, (bits, c) -> bits ^ shiftleft(1L, ascii(c) & 63))").alias("chars")
    pairs = [F.expr(f"aggregate(next, 0L, (bits, h) -> if((h >>> 6) & 3 = {i}, bits ^ shiftleft(1L, cast(h & 63 as int)), bits))").alias(f"pairs{i}") for i in range(4)]
    return lines.select("hash", "line", "length", chars, *pairs)


def _places(texts: DataFrame, allowed: Callable[[Column], Column], fetch: Callable[[DataFrame], DataFrame] | None) -> tuple[DataFrame, DataFrame]:
    """Segments at which lines meet (key, moved, and hash and marks of the line), and those lines (hash, line and marks)."""
    segments = stored(_segments(texts, allowed), "line-segments")
    moved = stored(_only_marked(_substrings(texts, allowed), segments), "moved-segments")
    every = segments.withColumn("moved", F.lit(False)).unionByName(moved.withColumn("moved", F.lit(True)))
    # Most segments stand in one line only.
    met = (every.groupBy("key").agg(F.min("hash").alias("low"), F.max("hash").alias("high"), F.min("moved").alias("moved"))
           .where("low < high and not moved").select("key"))
    places = stored(every.join(_bounded(stored(met, "shared-segments")), "key").distinct(), "segment-places")
    wanted = stored(places.select("hash").distinct(), "candidate-hashes")
    known = fetch(wanted) if fetch else texts.join(_bounded(wanted), "hash", "left_semi")
    known = stored(_marked_lines(known.dropDuplicates(["hash"])).withColumn("edits", allowed(F.col("length"))), "candidate-lines")
    return stored(places.join(known.drop("line"), "hash"), "marked-places"), known


def _close_pairs(some: DataFrame, others: DataFrame, which: str, known: DataFrame) -> DataFrame:
    """Pairs (a, b) of a line of ``some`` and one of ``others`` that meet at a segment, fulfil ``which`` and are close.

    ``which`` is a condition on their places ``x`` and ``y``.
    """
    # Lines are told apart by their marks before they become a pair; only pairs that are left fetch their lines.
    edits = "if(x.length < y.length, x.edits, y.edits)"
    differ = " + ".join(f"bit_count(x.pairs{i} ^ y.pairs{i})" for i in range(4))
    likely = f"abs(x.length - y.length) <= {edits} and {differ} <= 4 * {edits} and bit_count(x.chars ^ y.chars) <= 2 * {edits}"
    x, y = (rows.select("key", F.struct(*(c for c in rows.columns if c != "key")).alias(name)) for rows, name in ((some, "x"), (others, "y")))
    found = x.join(y, (x["key"] == y["key"]) & F.expr(f"({which}) and {likely}"))
    found = stored(found.select(F.col("x.hash").alias("a"), F.col("y.hash").alias("b"), F.expr(edits).alias("edits")).distinct(), "likely-pairs")
    for end in "ab":
        found = found.join(known.select(F.col("hash").alias(end), F.col("line").alias(f"line_{end}")), end)
    # The time for a distance grows with the square of the length, so only what lies between equal ends is compared.
    middle = F.array(F.struct(F.col("line_a").alias("a"), F.col("line_b").alias("b")))
    for _ in range(2):
        middle = F.transform(middle, _without_beginning)
    near = F.transform(middle, lambda m: F.call_function("levenshtein", m["a"], m["b"], F.col("edits")) >= 0)[0]
    return found.where(near).select("a", "b")


def _all_close_pairs(places: DataFrame, known: DataFrame) -> DataFrame:
    """All close pairs (a, b) among lines that meet, each once."""
    pairs = _close_pairs(places.where("not moved"), places, "x.hash < y.hash or y.moved and x.hash <> y.hash", known)
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_lines(texts: DataFrame, allowed: Callable[[Column], Column] = allowed_edits,
               fetch: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Pairs (a, b) of hashes of different lines that are as close as ``allowed`` says for the length of the shorter one.

    ``texts`` has hash and line, in any number of copies.  ``fetch`` may return the rows of
    ``texts`` with the hashes that it is given, if there is a quicker way to find them.
    """
    return _all_close_pairs(*_places(texts, allowed, fetch))


def _close_to_leaders(places: DataFrame, known: DataFrame, first: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Lines (hash) that are close to one that leads its company, and the places of lines that are still open.

    A line that comes first at all its segments has no earlier close one and stays, so what is close
    to it goes, without comparing those lines with each other.  This is repeated while many lines meet at a segment.
    """
    gone = []
    for _ in range(LEADER_ROUNDS):
        sizes = places.groupBy("key").count().agg(F.sum("count"), F.sum(F.col("count") * F.col("count"))).first()
        if not sizes[0] or sizes[1] <= CROWDED * sizes[0]:
            break
        if "first" not in places.columns:
            places = stored(places.join(first, "hash"), "ordered-places")
        leads = places.groupBy("key").agg(F.min_by("hash", "first").alias("lead"))
        led = places.join(leads, "key").groupBy("hash").agg(F.max(F.col("lead") != F.col("hash")).alias("led"))
        leaders = stored(led.where("not led").select("hash"), "leading-lines")
        late = _close_pairs(places.join(_bounded(leaders), "hash"), places, "x.hash <> y.hash and not (x.moved and y.moved)", known)
        late = stored(late.select(F.col("b").alias("hash")).distinct(), "led-lines")
        gone.append(late)
        places = stored(places.join(_bounded(leaders.unionByName(late)), "hash", "left_anti"), "open-places")
    return gone, places


def _bounded(hashes: DataFrame) -> DataFrame:
    """``hashes``, marked for broadcast if they are few."""
    return F.broadcast(hashes) if hashes.count() <= BROADCAST_HASHES else hashes


def close_to_kept(pairs: DataFrame) -> DataFrame:
    """Of lines in pairs (early, late), those (hash) that are close to an earlier line that stays.

    A line without an earlier close one stays, and what is close to it goes; lines that were
    close only to such as go now are looked at again.
    """
    gone = []
    while not pairs.isEmpty():
        kept = pairs.select(F.col("early").alias("hash")).distinct().join(pairs.select(F.col("late").alias("hash")), "hash", "left_anti")
        now = stored(pairs.join(kept, pairs["early"] == kept["hash"], "left_semi").select(F.col("late").alias("hash")).distinct(), "close-lines")
        gone.append(now)
        for end in ("early", "late"):
            pairs = pairs.join(now, pairs[end] == now["hash"], "left_anti")
        pairs = stored(pairs, "open-pairs")
    return reduce(DataFrame.unionByName, gone) if gone else pairs.select(F.col("late").alias("hash"))


def remove_repeated_lines(docs: DataFrame, allowed: Callable[[Column], Column] = allowed_edits) -> DataFrame:
    """``docs`` without repeated lines, and ``lines_removed``; every row and every other column stays.

    Lines are compared with white space runs as one space.  Of equal lines the one with
    the smallest (doc_id, position) stays; a line close to an earlier one that stays
    (within ``allowed`` edits) goes.  Rows with equal texts lose the same lines, so a line that recurs
    only in copies of its whole text stays.  Blank lines and null texts stay as they are.
    """
    every = _occurrences(docs.select("doc_id", F.col("text").cast("string").alias("text")))
    places = stored(every.select("doc_id", "body", "pos", "hash"), "lines")
    place, spot = F.struct("doc_id", "body", "pos"), F.struct("body", "pos")
    counted = places.groupBy("hash").agg(F.min(place).alias("first"), (F.min(spot) != F.max(spot)).alias("recurs"))
    counted = stored(counted, "line-counts")
    first = counted.select("hash", "first")

    def fetch(wanted: DataFrame) -> DataFrame:
        # Only the texts where these lines stand first are taken apart again.
        owners = stored(first.join(_bounded(wanted), "hash").select(F.col("first.doc_id").alias("owner"), F.col("first.body").alias("owned")).distinct(), "line-owners")
        texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
        texts = texts.join(_bounded(owners), F.col("doc_id").eqNullSafe(F.col("owner")) & (F.xxhash64("text") == F.col("owned")), "left_semi")
        return _occurrences(texts).select("hash", "line").join(_bounded(wanted), "hash", "left_semi")

    meeting, known = _places(every.select("hash", "line"), allowed, fetch)
    led, meeting = _close_to_leaders(meeting, known, first)
    near = _all_close_pairs(meeting, known)
    ordered = (near.join(first.select(F.col("hash").alias("a"), F.col("first").alias("first_a")), "a")
               .join(first.select(F.col("hash").alias("b"), F.col("first").alias("first_b")), "b")
               .select(F.when(F.col("first_a") < F.col("first_b"), F.struct(F.col("a").alias("early"), F.col("b").alias("late")))
                       .otherwise(F.struct(F.col("b").alias("early"), F.col("a").alias("late"))).alias("pair")).select("pair.*"))
    late = reduce(DataFrame.unionByName, led, close_to_kept(stored(ordered, "close-pairs"))).withColumn("late", F.lit(True))
    # Stored first, so that the join splits a line that very many documents hold.
    repeated = (counted.join(late, "hash", "left").where(F.col("late") | F.col("recurs"))
                .select("hash", F.when(F.col("late").isNull(), F.struct("first.body", "first.pos")).alias("kept")))
    repeated = stored(repeated, "repeated-lines")
    gone = (places.select("doc_id", "body", "pos", "hash").join(repeated, "hash").where(F.col("kept").isNull() | (spot != F.col("kept")))
            .groupBy(F.col("doc_id").alias("gone_id"), F.col("body").alias("gone_body")).agg(F.collect_set("pos").alias("gone")))
    columns = [c for c in docs.columns if c != "lines_removed"]
    # Whole rows go along as one column, so their names cannot clash with the ones used here.
    rows = docs.select("doc_id", F.xxhash64(F.col("text").cast("string")).alias("body"), F.col("text").alias("whole"),
                       F.struct(*(c for c in columns if c != "text")).alias("row"))
    rows = rows.join(gone, F.col("doc_id").eqNullSafe(F.col("gone_id")) & (F.col("body") == F.col("gone_body")), "left")
    places = F.sequence(F.lit(0), F.size("parts") - 1)
    left = F.expr("array_join(transform(staying, i -> get(parts, i)), '\n')")
    rows = rows.withColumn("parts", F.when(F.col("gone").isNotNull(), F.split("whole", "\n"))).withColumn("staying", F.when(F.col("gone").isNotNull(), F.array_except(places, "gone")))
    text = F.when(F.col("gone").isNull(), F.col("whole")).otherwise(left).alias("text")
    return rows.select(*(text if c == "text" else F.col("row")[c].alias(c) for c in columns),
                       F.coalesce(F.size("gone"), F.lit(0)).alias("lines_removed"))


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its text freed of repeated lines, and how many it lost."""
    return remove_repeated_lines(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
