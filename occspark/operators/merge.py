"""Concatenation of table parts that arrive separately.

A harvest can come as several downloads (located records, unlocated records,
media files cut into pieces).  The parts are disjoint by construction, so they
are concatenated as they are: columns are matched by name, every row is kept
and nothing is deduplicated.  A union is a narrow operation, so no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from occspark.sinks.split import tsv_line, write_lines
from occspark.sources.text import scan_core


def merge_parts(parts: Iterable[DataFrame]) -> DataFrame:
    """All rows of all parts under the first part's column order; columns must agree by name."""
    frames = list(parts)
    if not frames:
        raise ValueError("merge_parts needs at least one part")
    columns = frames[0].columns
    for i, frame in enumerate(frames[1:], start=1):
        if sorted(frame.columns) != sorted(columns):
            raise ValueError(f"part {i} has columns {frame.columns}, expected {columns}")
    return reduce(lambda a, b: a.unionByName(b), frames).select(*[f"`{c}`" for c in columns])


def merge_text_parts(spark: SparkSession, paths: list[str], out: str) -> DataFrame:
    """Merge tab-delimited files, each with a header, into one with a single header; return its rows as text."""
    scans = [scan_core(spark, path) for path in paths]
    header = scans[0].header
    rows = merge_parts([scan.rows.select(*[f"`{c}`" for c in scan.header]) for scan in scans])
    write_lines(rows, out, header[:1], header="\t".join(header), line=tsv_line(header))
    return scan_core(spark, out).rows.select(*[f"`{c}`" for c in header])
