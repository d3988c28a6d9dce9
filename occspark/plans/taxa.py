"""Taxon jobs: period comparison, taxon lists, name canonicalisation and their exports."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from occspark.functions.text import quote_nonnumeric
from occspark.operators.quality import valid_rows
from occspark.operators.repair import booleans_to_text as bools_to_text
from occspark.operators.selection import preview
from occspark.operators.taxa import (TAXON_COLUMNS, approx_distinct_taxa, canonicalize_names,
                                     distinct_taxa, split_by_period, taxa_only_in,
                                     taxon_checklist, taxon_turnover)
from occspark.session import shared_dir
from occspark.sinks.delimited import export_delimited
from occspark.sinks.files import write_small_file
from occspark.sinks.split import write_lines
from occspark.sources.tables import Tables

ROW_ID = ("download", "line_no", "gbifID")


def _periods(spark: SparkSession, root: str, cut: str, kingdom: str) -> DataFrame:
    occ = Tables(spark, root).occurrence.select(*ROW_ID, "scientificName", "eventDate", "kingdom")
    return split_by_period(occ, cut, kingdom).select(*ROW_ID, "scientificName", "eventDate", "period")


def split_by_period_job(spark: SparkSession, root: str, cut: str = "1980",
                        kingdom: str = "Animalia") -> DataFrame:
    """Rows of one kingdom labelled 'before' or 'after' the cut by text comparison."""
    return _periods(spark, root, cut, kingdom)


def taxa_only_in_period(spark: SparkSession, root: str, cut: str = "1980",
                        kingdom: str = "Animalia") -> DataFrame:
    return taxa_only_in(_periods(spark, root, cut, kingdom))


def taxon_turnover_counts(spark: SparkSession, root: str, cut: str = "1980",
                          kingdom: str = "Animalia") -> DataFrame:
    return taxon_turnover(_periods(spark, root, cut, kingdom))


def approx_distinct_taxa_per_dataset(spark: SparkSession, root: str) -> DataFrame:
    occ = valid_rows(Tables(spark, root).occurrence.select("datasetKey", "taxonKey"))
    return approx_distinct_taxa(occ)


def dataset_taxon_checklist(spark: SparkSession, root: str) -> DataFrame:
    occ = valid_rows(Tables(spark, root).occurrence.select("datasetKey", "taxonKey", "eventDate"))
    return taxon_checklist(occ)


def quoted_line(df: DataFrame, fields: list[str]) -> Column:
    """The fields of ``df`` joined by one tab, non-numeric values quoted, null as empty."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return F.concat_ws("\t", *[quote_nonnumeric(F.col(f"`{c}`"), types[c]) for c in fields])


def quoted_lines(df: DataFrame, fields: list[str]) -> DataFrame:
    """``df`` with ``line``: its fields rendered by :func:`quoted_line`."""
    return df.withColumn("line", quoted_line(df, fields))


# Fields of the quoted name export, in output order.
QUOTED_EXPORT_FIELDS = ["gbifID", "scientificName", "scientificNameAuthorship", "eventDate"]


def export_quote_nonnumeric(spark: SparkSession, root: str) -> DataFrame:
    """Render and write rows as tab-separated lines with non-numeric values quoted."""
    occ = Tables(spark, root).occurrence.select("download", "line_no", *QUOTED_EXPORT_FIELDS)
    write_lines(occ, f"{shared_dir(spark, 'export')}/quoted", ["download", "line_no"],
                header="\t".join(QUOTED_EXPORT_FIELDS), line=quoted_line(occ, QUOTED_EXPORT_FIELDS))
    return quoted_lines(occ, QUOTED_EXPORT_FIELDS).select("download", "line_no", "line")


def canonicalize_scientific_names(spark: SparkSession, root: str) -> DataFrame:
    """Strip authors from names, keep or fill the authorship, export every column quoted.

    Reports the rows read and the names changed next to the export."""
    occ = Tables(spark, root).occurrence
    named, out = canonicalize_names(occ), shared_dir(spark, "names")
    report = Observation("names")

    def prepare(rows: DataFrame) -> DataFrame:
        # Names are parsed after the sort, once per written row, and counted as they pass; the header row has rank 0.
        parsed, row = canonicalize_names(rows.withColumn("_sent", F.col("scientificName"))), F.col("_rank") > 0
        changed = ~F.col("scientificName").eqNullSafe(F.col("_sent"))
        return parsed.observe(report, F.count_if(row).alias("rows_read"), F.count_if(row & changed).alias("names_changed"))

    write_lines(occ, f"{out}/occurrence", ["download", "line_no"], header="\t".join(named.columns),
                line=quoted_line(named, named.columns), prepare=prepare)
    write_small_file(spark, f"{out}/_report.json", json.dumps(report.get))
    return named.select("download", "line_no", "scientificName", "scientificNameAuthorship")


def export_distinct_taxa(spark: SparkSession, root: str) -> DataFrame:
    """One full taxon row per taxon key, written as delimited text with a header."""
    taxa = distinct_taxa(Tables(spark, root).occurrence)
    export_delimited(taxa, f"{shared_dir(spark, 'export')}/distinct_taxa", sep=",",
                     order=["taxonKey"])
    return taxa.select("taxonKey", *[c for c in TAXON_COLUMNS if c != "taxonKey"])


def booleans_to_text(spark: SparkSession, root: str) -> DataFrame:
    """Occurrence with non-``has`` booleans as text; the changed names are stored beside it."""
    occ = Tables(spark, root).occurrence
    repaired, changed = bools_to_text(occ)
    write_small_file(spark, f"{shared_dir(spark, 'repair')}/changed_columns.json", json.dumps(changed))
    return repaired.select("download", "line_no", "hasCoordinate", "isInCluster", "repatriated")


def preview_rows(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """The first ``n`` occurrence rows in input order, every column."""
    return preview(Tables(spark, root).occurrence, n)


def preview_schema(spark: SparkSession, root: str) -> DataFrame:
    """No rows, the full occurrence schema: the empty copy used to create a table like it."""
    return preview(Tables(spark, root).occurrence, 0)
