"""Delimited text exports that keep null, empty, quotes, tabs, line breaks and padding apart.

Files are written in parallel as ordered ``part-*`` files; the first part begins
with the only header line, so the parts in name order are the whole file.

Quoting follows the database export format: null is an empty field, the
empty string is ``""``, and a value holding the separator, a quote or a line
break is quoted with inner quotes doubled.  Leading and trailing spaces are
kept.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from occspark.sinks.split import write_lines
from occspark.sources.records import quoted_records, without_header

# Microseconds and the zone are kept, which the default format drops.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def _options(sep: str) -> dict:
    return {"sep": sep, "quote": '"', "escape": '"', "timestampFormat": TIMESTAMP_FORMAT, "lineSep": "\n",
            "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def header_line(columns: list[str], sep: str) -> str:
    def quoted(name: str) -> str:
        return '"' + name.replace('"', '""') + '"' if any(ch in name for ch in (sep, '"', "\n", "\r")) else name
    return sep.join(quoted(c) for c in columns)


def delimited_line(columns: list[str], sep: str) -> F.Column:
    """One row as delimited text."""
    options = _options(sep) | {"nullValue": "", "emptyValue": '""'}
    return F.to_csv(F.struct(*[F.col(f"`{c}`") for c in columns]), {k: str(v) for k, v in options.items()})


def export_delimited(df: DataFrame, path: str, sep: str = "\t", order: list[str] | None = None,
                     partitions: int | None = None) -> str:
    """Write ``df`` as UTF-8 delimited text in ``order`` (by default that of its first column)."""
    return write_lines(df, path, order or df.columns[:1], header=header_line(df.columns, sep), partitions=partitions,
                       line=delimited_line(df.columns, sep))


def parse_records(records: DataFrame, schema: StructType | str, sep: str = "\t", corrupt: str | None = None) -> DataFrame:
    """Replace the raw text ``value`` of records by the columns of ``schema``.

    Malformed records fail the read unless ``corrupt`` names a column of the schema for them.
    """
    # An unquoted empty field reads as null and "" as '': null is read as a text that no value can hold.
    options = _options(sep) | {"nullValue": uuid.uuid4().hex}
    options |= {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": corrupt} if corrupt else {"mode": "FAILFAST"}
    ddl = schema if isinstance(schema, str) else ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    parsed = F.from_csv("value", F.lit(ddl), {k: str(v) for k, v in options.items()})
    return records.withColumn("value", parsed).select("value.*", *[c for c in records.columns if c != "value"])


def load_delimited(spark: SparkSession, path: str, schema: StructType | str, sep: str = "\t",
                   has_header: bool = True) -> DataFrame:
    """Read files written by :func:`export_delimited`, or any by the same rules, each by many tasks.

    Only the first file in name order has a header.
    """
    records = quoted_records(spark, path)
    if has_header:
        records = without_header(spark, records, path)
    return parse_records(records.select("value"), schema, sep)


def force_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """Empty strings as null in the listed columns."""
    return df.select(*[F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) if c in columns else F.col(f"`{c}`") for c in df.columns])
