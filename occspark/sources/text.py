"""Line-oriented text sources: delimited occurrence files and raw extension lines.

A source is a file or a folder of parts.  Positions run over all parts in name
order, and only the first part needs a header.  Spark reads a large file in
byte-range splits; inside a split the lines arrive in order and get
consecutive tags from ``monotonically_increasing_id``.  A table of per-split
line counts (one row per split) gives every split its offset, so numbering
needs no sort and no single task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from occspark.session import shared_dir
from occspark.sinks.delimited import force_null, parse_records
from occspark.sinks.files import first_data_file
from occspark.sources.records import quoted_records, with_positions, without_header

# Splits beyond this count are joined back by shuffle instead of broadcast.
BROADCAST_SPLITS = 1_000_000


def with_line_numbers(scan: DataFrame, out: str = "pos", header: str | None = None) -> DataFrame:
    """Number the lines of a file scan from 1, over all files in name order.

    ``scan`` must come straight from a file reader (it reads ``_metadata``).
    With ``header`` the first record of a file is left out if its ``value`` is that text.
    The tagged records are written once, so both passes see the same tags.
    """
    spark = scan.sparkSession
    tagged = scan.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_start"))
    path = f"{shared_dir(spark, 'lines')}/tagged"
    tagged.withColumn("_tag", F.monotonically_increasing_id()).write.parquet(path)
    tagged = spark.read.parquet(path)
    # Only numbers are aggregated: with a text among them, a task would sort all the lines of its splits.
    is_head = F.lit(False) if header is None else (F.col("_start") == 0) & F.min("_tag").eqNullSafe(F.min(F.when(F.col("value") == header, F.col("_tag"))))
    blocks = (tagged.groupBy("_file", "_start")
              .agg(F.min("_tag").alias("_first"), F.count(F.lit(1)).alias("_n"), is_head.cast("int").alias("_head")))
    # One row for each split of a file, so a single task sorts them.
    before = Window.orderBy("_file", "_start").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum(F.col("_n") - F.col("_head")).over(before), F.lit(0))).drop("_n")
    if blocks.count() <= BROADCAST_SPLITS:
        blocks = F.broadcast(blocks)
    place = F.col("_tag") - F.col("_first") + 1 - F.col("_head")
    return (tagged.join(blocks, ["_file", "_start"]).where(place > 0)
            .withColumn(out, (F.col("_offset") + place).cast("bigint"))
            .drop("_file", "_start", "_tag", "_first", "_head", "_offset"))


def _header(spark: SparkSession, path: str) -> str:
    return spark.read.option("lineSep", "\n").text(first_data_file(spark, path)).first()["value"].removesuffix("\r")


def _read_lines(spark: SparkSession, path: str) -> tuple[str, DataFrame]:
    """The header line, and the lines after it with their positions.

    Lines are split at LF only, so a stray CR inside a value stays data; a CR
    before the LF (CRLF line ends) is dropped."""
    raw = spark.read.option("lineSep", "\n").text(path)
    raw = raw.select(F.regexp_replace("value", "\r\\z", "").alias("value"), "_metadata")
    header = _header(spark, path)
    return header, with_line_numbers(raw, header=header)


def _numbered_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of quoted text after its header, with their positions."""
    return with_positions(without_header(spark, quoted_records(spark, path), path)).select("value", "pos")


@dataclass
class CoreScan:
    rows: DataFrame        # pos, every header column as text, n_fields
    header: list[str]
    malformed: DataFrame   # pos, n_fields, raw line: rows whose field count differs from the header


def scan_core(spark: SparkSession, path: str, dialect: str = "raw") -> CoreScan:
    """Read tab-delimited text whose first line names the columns; every column is text.

    Dialect ``raw`` treats quotes as data and reads an empty field as the empty
    string; ``quoted`` reads files written by the delimited exporter, where an empty
    field is null and a quoted value may hold tabs and line breaks.  The schema always
    comes from the header, never from inference.  Lines with too few or too many
    fields are kept and listed in ``malformed``.
    """
    if dialect not in ("raw", "quoted"):
        raise ValueError(f"unknown dialect {dialect!r}")
    if dialect == "quoted":
        header = _header(spark, path).split("\t")
        fields = ", ".join(f"`{c}` string" for c in [*header, "_corrupt"])
        rows = parse_records(_numbered_records(spark, path), fields, corrupt="_corrupt")
        bad = rows.where("_corrupt is not null").select("pos", F.size(F.split("_corrupt", "\t", -1)).alias("n_fields"),
                                                       F.col("_corrupt").alias("raw_line"))
        n = F.when(F.col("_corrupt").isNull(), len(header)).otherwise(F.size(F.split("_corrupt", "\t", -1)))
        return CoreScan(rows.select("pos", *[F.col(f"`{c}`") for c in header], n.alias("n_fields")), header, bad)
    line, body = _read_lines(spark, path)
    header = line.split("\t")
    fields = F.split(F.col("value"), "\t", -1)
    rows = body.select("pos", *[F.get(fields, i).alias(name) for i, name in enumerate(header)],
                       F.size(fields).alias("n_fields"))
    malformed = body.select("pos", F.size(fields).alias("n_fields"), F.col("value").alias("raw_line")) \
        .filter(F.col("n_fields") != len(header))
    return CoreScan(rows, header, malformed)


@dataclass
class ExtensionScan:
    rows: DataFrame        # pos, gbifID (text before the first tab), raw_line
    header: str


def scan_extension(spark: SparkSession, path: str) -> ExtensionScan:
    """Read an extension file as its record id and the untouched line; keep the header."""
    header, lines = _read_lines(spark, path)
    return ExtensionScan(lines.select("pos", F.substring_index("value", "\t", 1).alias("gbifID"),
                                      F.col("value").alias("raw_line")), header)


def import_with_positions(spark: SparkSession, path: str, like, columns: list[str], sep: str = ",") -> DataFrame:
    """Load quoted delimited text with a header line, using another table's schema.

    An unquoted empty field is null; ``""`` is null in the listed columns and the empty
    string elsewhere.  ``pos`` is the record's number after the header line.
    """
    return force_null(parse_records(_numbered_records(spark, path), like, sep), columns)
