"""Records of quoted delimited text, read by many tasks.

A quoted value may hold line breaks, so where a record ends depends on all quotes
before it.  Only their number matters: where it is even, a line break ends a
record.  One pass counts the quotes of every block of a file, running sums tell how
each block begins, and a second pass puts the lines of a block together.  The few
records that go on in the next block are joined afterwards.

This holds for text whose quotes stand only around values or, doubled, inside them.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from occspark.sinks.files import first_data_file
from occspark.sinks.stage import stored

# Blocks beyond this count are joined by shuffle instead of broadcast.
BROADCAST_BLOCKS = 1_000_000
# Pieces of records: a whole one, its beginning, a block within it, and its end.
WHOLE, BEGINS, GOES_ON, ENDS = range(4)
PIECES = "value string, _file string, _start long, _nth long, _piece int"


def _put_together(batches):
    """Lines of whole blocks, in order, as records (columns of PIECES)."""
    block, nth, held, within, begun_before = None, 0, [], False, False

    def rest():
        # What is still open at the end of a block.
        if held:
            yield "\n".join(held), *block, nth, GOES_ON if begun_before else BEGINS

    for batch in batches:
        quotes = pc.count_substring(batch["value"], '"').to_numpy(zero_copy_only=False)
        files, starts = batch["_file"].dictionary_encode(), batch["_start"].to_numpy(zero_copy_only=False)
        names, codes = files.dictionary.to_pylist(), files.indices.to_numpy(zero_copy_only=False)
        found = []
        for line, n, code, start, odd in zip(batch["value"].to_pylist(), quotes.tolist(), codes.tolist(), starts.tolist(), batch["_odd"].to_pylist()):
            if block != (names[code], start):
                found.extend(rest())
                block, nth, held, within = (names[code], start), 0, [], odd
                begun_before = odd
            within ^= bool(n % 2)
            if within:
                held.append(line)
                continue
            if held:
                held.append(line)
                line, held = "\n".join(held), []
            found.append((line, *block, nth, ENDS if begun_before else WHOLE))
            nth += not begun_before
            begun_before = False
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
            zip(*found) if found else [[]] * 5, [pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int32()])], ["value", "_file", "_start", "_nth", "_piece"])
    if last := list(rest()):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
            zip(*last), [pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int32()])], ["value", "_file", "_start", "_nth", "_piece"])


def quoted_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of a file or of a folder of parts, the header included, as its raw text ``value``.

    ``_file``, ``_start`` and ``_nth`` give its place: the block in which it begins and its
    number there, from 0.  A quote that is never closed makes one record of the rest of its file.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_start"))
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    before = Window.partitionBy("_file").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (lines.groupBy("_file", "_start").agg(F.sum(quotes).alias("_quotes"))
              .select("_file", "_start", (F.coalesce(F.sum("_quotes").over(before), F.lit(0)) % 2 == 1).alias("_odd")))
    blocks = stored(blocks, "text-blocks")
    if blocks.count() <= BROADCAST_BLOCKS:
        ready = lines.join(F.broadcast(blocks), ["_file", "_start"])
    else:
        ready = (lines.withColumn("_tag", F.monotonically_increasing_id()).join(blocks, ["_file", "_start"])
                 .repartition("_file", "_start").sortWithinPartitions("_file", "_start", "_tag"))
    pieces = stored(ready.select("value", "_file", "_start", "_odd").mapInArrow(_put_together, PIECES), "text-records")

    # At most two pieces of each block are parts of records: the end of one comes first, the beginning of another last.
    order = Window.partitionBy("_file").orderBy("_start", F.col("_piece") == BEGINS)
    parts = pieces.where(F.col("_piece") != WHOLE).withColumn("_record", F.sum((F.col("_piece") == BEGINS).cast("int")).over(order))
    piece = F.sort_array(F.collect_list(F.struct("_start", (F.col("_piece") == BEGINS).alias("begins"), "_nth", "value")))
    joined = (parts.groupBy("_file", "_record").agg(piece.alias("p"))
              .select(F.array_join(F.transform("p", lambda x: x["value"]), "\n").alias("value"), "_file", F.col("p")[0]["_start"].alias("_start"), F.col("p")[0]["_nth"].alias("_nth")))
    return pieces.where(F.col("_piece") == WHOLE).drop("_piece").unionByName(joined)


def without_header(spark: SparkSession, records: DataFrame, path: str) -> DataFrame:
    """All records but the first one of the first file in name order."""
    first = first_data_file(spark, path)
    if first is None:
        return records
    name = spark.read.text(first).select("_metadata.file_path").first()[0]
    return records.where(~((F.col("_file") == name) & (F.col("_start") == 0) & (F.col("_nth") == 0)))


def with_positions(records: DataFrame, out: str = "pos") -> DataFrame:
    """Number records from 1 over all files in name order."""
    # One row for each block, so a single task sorts them.
    before = Window.orderBy("_file", "_start").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (records.groupBy("_file", "_start").agg(F.count(F.lit(1)).alias("_n"), F.min("_nth").alias("_least"))
              .withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_least") + 1).drop("_n", "_least"))
    return records.join(blocks, ["_file", "_start"]).withColumn(out, F.col("_offset") + F.col("_nth")).drop("_offset")
