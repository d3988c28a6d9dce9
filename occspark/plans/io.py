"""Delimited text round trips: export a table, read it back and compare."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from occspark.plans.region import clip_occurrences, restrict_verbatim
from occspark.session import shared_dir
from occspark.sinks.delimited import export_delimited, load_delimited
from occspark.sinks.files import write_small_file
from occspark.sources.tables import Tables

ORDER = ["download", "line_no"]


def export_and_compare(df: DataFrame, out: str, name: str) -> DataFrame:
    """Write ``df`` as tab-separated text, read it back with its types and report differences.

    The report (``<name>.json``) has the row counts and how many rows differ in any value.
    """
    spark, path = df.sparkSession, f"{out}/{name}"
    export_delimited(df, path, "\t", order=ORDER)
    back = load_delimited(spark, path, df.schema, "\t")
    # Equal tables have the same multiset of row hashes.
    row = F.xxhash64(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}), *ORDER).alias("row")
    per_hash = [t.select(row).groupBy("row").agg(F.count(F.lit(1)).alias(n)) for t, n in ((df, "sent"), (back, "read"))]
    both = per_hash[0].join(per_hash[1], "row", "full").na.fill(0)
    report = both.agg(F.coalesce(F.sum("sent"), F.lit(0)).alias("rows"), F.coalesce(F.sum("read"), F.lit(0)).alias("rows_read_back"),
                      F.coalesce(F.sum(F.greatest(F.col("sent") - F.col("read"), F.lit(0))), F.lit(0)).alias("rows_that_differ"))
    write_small_file(spark, f"{out}/{name}.json", json.dumps(report.first().asDict()))
    return back


def export_verbatim_delimited(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Verbatim as tab-separated text with a header, read back: nulls, empty strings, quotes, tabs and padding survive."""
    back = export_and_compare(Tables(spark, root).verbatim, out or shared_dir(spark, "export"), "verbatim")
    return back.select("download", "line_no", "gbifID", "decimalLatitude", "decimalLongitude", "occurrenceRemarks")


def export_filtered_occurrence(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Export the whole filtered occurrence stage table and read it back unchanged."""
    stage, _ = clip_occurrences(spark, root)
    return export_and_compare(stage.drop("via"), out or shared_dir(spark, "export"), "occurrence_filtered")


def export_filtered_verbatim(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Export the whole filtered verbatim stage table and read it back unchanged."""
    core, _ = clip_occurrences(spark, root)
    return export_and_compare(restrict_verbatim(spark, root, core), out or shared_dir(spark, "export"), "verbatim_filtered")
