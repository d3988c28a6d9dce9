"""Regional jobs: clip the harvest to the study area and count what lies inside.

The filtered core is the located records strictly inside a boundary row plus
the unlocated records whose state is one of the region's spellings.  It is
computed in one scan: the Parquet reader first skips row groups that are
neither inside the boundary's bounding box nor possibly unlocated, then the
points meet the broadcast band table.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from occspark.functions.spatial import read_degrees
from occspark.operators.quality import valid_rows
from occspark.operators.repair import booleans_to_text
from occspark.operators.routing import restrict_extension
from occspark.operators.selection import (ADMIN_AREA, REGION_SPELLINGS, located_condition,
                                          unlocated_condition)
from occspark.operators.spatial import locate, prepare_boundary
from occspark.operators.taxa import name_status, split_by_period
from occspark.session import shared_dir
from occspark.sinks.files import write_small_file
from occspark.sinks.stage import materialize
from occspark.sources.tables import Tables, table_path


def filtered_core(occurrence: DataFrame, boundary: DataFrame,
                  spellings=REGION_SPELLINGS) -> DataFrame:
    """Occurrence rows in the region with ``via`` = 'boundary' or 'unlocated'; each row once."""
    prep = prepare_boundary(boundary)
    located = located_condition()
    unlocated = unlocated_condition(spellings)
    candidates = occurrence.filter((located & prep.bbox_filter(F.col("decimalLongitude"),
                                                               F.col("decimalLatitude"))) | unlocated)
    tagged = locate(candidates, prep, out="_ids", keep_all=True)
    via = (F.when(located & (F.size("_ids") > 0), F.lit("boundary"))
           .when(unlocated, F.lit("unlocated")))
    return tagged.withColumn("via", via).filter(F.col("via").isNotNull()).drop("_ids")


def region_dataset_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per source dataset: valid records strictly inside the region (flags not consulted),
    their distinct non-null taxa, and the media rows of those records."""
    t = Tables(spark, root)
    occ = valid_rows(t.occurrence.select("datasetKey", "gbifID", "taxonKey",
                                         "decimalLongitude", "decimalLatitude"))
    region = locate(occ, t.boundary, out="_ids", keep_all=False).filter(F.size("_ids") > 0)
    # One shuffle of the region rows; every figure below reads that exchange, so the
    # occurrence scan and the boundary test run once.
    triples = (region.groupBy("datasetKey", "gbifID", "taxonKey")
               .agg(F.count(F.lit(1)).alias("_n")))
    records = triples.groupBy("datasetKey").agg(F.sum("_n").alias("n_records"))
    taxa = (triples.filter(F.col("taxonKey").isNotNull()).select("datasetKey", "taxonKey").distinct()
            .groupBy("datasetKey").agg(F.count(F.lit(1)).alias("n_taxa")))
    media_per_id = t.multimedia.groupBy("gbifID").agg(F.count(F.lit(1)).alias("_m"))
    media = (triples.select("datasetKey", "gbifID").distinct()
             .join(media_per_id, on="gbifID", how="inner")
             .groupBy("datasetKey").agg(F.sum("_m").alias("n_media")))
    return (records.join(taxa, "datasetKey", "left").join(media, "datasetKey", "left")
            .select("datasetKey", F.col("n_records").cast("bigint").alias("n_records"),
                    F.coalesce("n_taxa", F.lit(0)).cast("bigint").alias("n_taxa"),
                    F.coalesce("n_media", F.lit(0)).cast("bigint").alias("n_media")))


ROW_ID = ("download", "line_no", "gbifID")


def clip_to_boundary(spark: SparkSession, root: str) -> DataFrame:
    """Each occurrence row paired with every boundary row strictly containing its point."""
    from occspark.operators.spatial import clip_to_boundary as clip
    t = Tables(spark, root)
    pts = t.occurrence.select(*ROW_ID, "decimalLongitude", "decimalLatitude")
    return clip(pts, t.boundary, how="inner").select("download", "line_no", "boundary_id", "gbifID")


def flag_within_region(spark: SparkSession, root: str) -> DataFrame:
    """Every occurrence row with ``inside``: strictly inside at least one boundary row."""
    from occspark.operators.spatial import flag_within
    t = Tables(spark, root)
    pts = t.occurrence.select(*ROW_ID, "decimalLongitude", "decimalLatitude")
    return flag_within(pts, t.boundary).select(*ROW_ID, "inside")


def select_located(spark: SparkSession, root: str) -> DataFrame:
    """Rows with usable coordinates inside the loose rectangle around the region."""
    from occspark.operators.selection import select_located as pick
    return pick(Tables(spark, root).occurrence).select(*ROW_ID)


def select_admin_area(spark: SparkSession, root: str, gid: str = ADMIN_AREA) -> DataFrame:
    """Rows tagged with the region's administrative area code."""
    from occspark.operators.selection import select_admin_area as pick
    return pick(Tables(spark, root).occurrence, gid).select(*ROW_ID)


def select_unlocated(spark: SparkSession, root: str) -> DataFrame:
    """Rows without coordinates whose state is one of the region's spellings."""
    from occspark.operators.selection import select_unlocated as pick
    return pick(Tables(spark, root).occurrence).select(*ROW_ID, "stateProvince")


def select_missing_longitude(spark: SparkSession, root: str) -> DataFrame:
    from occspark.operators.selection import select_missing
    return select_missing(Tables(spark, root).occurrence, "decimalLongitude").select(*ROW_ID)


def select_missing_kingdom(spark: SparkSession, root: str) -> DataFrame:
    from occspark.operators.selection import select_missing
    return select_missing(Tables(spark, root).occurrence, "kingdom", include_empty=True).select(*ROW_ID)


def compare_region_selections(spark: SparkSession, root: str, gid: str = ADMIN_AREA) -> DataFrame:
    """Per dataset: located rows inside the boundary and tagged with the area code, and those that are only one of the two."""
    t = Tables(spark, root)
    located = t.occurrence.where(located_condition()).select("datasetKey", "level1Gid", "decimalLongitude", "decimalLatitude")
    inside = F.size("_ids") > 0
    tagged = F.coalesce(F.col("level1Gid") == gid, F.lit(False))
    return (locate(located, t.boundary, out="_ids", keep_all=True).where(inside | tagged).groupBy("datasetKey")
            .agg(F.count_if(inside & tagged).alias("n_both"), F.count_if(inside & ~tagged).alias("n_missed"),
                 F.count_if(tagged & ~inside).alias("n_extra")))


def verbatim_boolean_columns(spark: SparkSession, root: str) -> DataFrame:
    """The boolean columns of the loaded verbatim table that the repair step turns into text.

    Filtering rows changes no type, so the names come from the schema alone."""
    loaded = spark.read.parquet(table_path(root, "verbatim_loaded"))
    return spark.createDataFrame([(c,) for c in booleans_to_text(loaded)[1]], "column_name string")


def clip_occurrences(spark: SparkSession, root: str, stage_root: str | None = None) -> tuple[DataFrame, list[str]]:
    """Store the filtered core as stage table ``occurrence_filtered``.

    All occurrence columns keep their order, ``via`` is appended, and boolean
    columns other than ``has*`` become text.  Returns the stored table and the
    names of the columns turned to text, which are also written beside it.
    """
    t = Tables(spark, root)
    core, changed = booleans_to_text(filtered_core(t.occurrence, t.boundary))
    stage_root = stage_root or shared_dir(spark, "stage")
    write_small_file(spark, f"{stage_root}/occurrence_filtered.booleans.json", json.dumps(changed), replace=True)
    return materialize(core, stage_root, "occurrence_filtered"), changed


def clip_download_to_region(spark: SparkSession, root: str, stage_root: str | None = None) -> DataFrame:
    """Whole regional clip, stored as a stage table; returns its key and repaired columns."""
    stored, _ = clip_occurrences(spark, root, stage_root)
    return stored.select(*ROW_ID, "via", "isInCluster", "repatriated")


def restrict_verbatim(spark: SparkSession, root: str, core: DataFrame,
                      stage_root: str | None = None) -> DataFrame:
    """Verbatim rows whose record is in the clipped core, stored as ``verbatim_filtered``."""
    verbatim = Tables(spark, root).verbatim
    kept = restrict_extension(verbatim, core.select("gbifID"))
    return materialize(kept, stage_root or shared_dir(spark, "stage"), "verbatim_filtered")


def restrict_verbatim_to_region(spark: SparkSession, root: str) -> DataFrame:
    """Whole verbatim clip: verbatim rows of records that survived the regional clip."""
    t = Tables(spark, root)
    core = filtered_core(t.occurrence, t.boundary)
    return restrict_verbatim(spark, root, core).select("download", "line_no", "gbifID")


def reconcile_stage_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of each clip and analysis stage, in one pass over the filtered core."""
    t = Tables(spark, root)
    core = filtered_core(t.occurrence.select(
        "download", "line_no", "gbifID", "decimalLongitude", "decimalLatitude", "hasCoordinate",
        "hasGeospatialIssues", "stateProvince", "kingdom", "eventDate"), t.boundary)
    # stored once: both the counts and the verbatim semi join read it
    core = materialize(core, shared_dir(spark, "stage"), "occurrence_filtered_counts")
    animal = F.col("kingdom") == "Animalia"
    counts = core.agg(
        F.count_if(F.col("via") == "boundary").alias("clipped"),
        F.count_if(F.col("via") == "unlocated").alias("unlocated"),
        F.count(F.lit(1)).alias("filtered"),
        F.count_if(F.col("decimalLongitude").isNull()).alias("no_longitude"),
        F.count_if(F.col("kingdom").isNull() | (F.col("kingdom") == "")).alias("no_kingdom"),
        F.count_if(animal & (F.col("eventDate") < "2000")).alias("before_2000"),
        F.count_if(animal & (F.col("eventDate") > "2000")).alias("after_2000"))
    stages = ["clipped", "unlocated", "filtered", "no_longitude", "no_kingdom",
              "before_2000", "after_2000"]
    unpivot = "stack({}, {}) AS (stage, n)".format(
        len(stages), ", ".join(f"'{s}', {s}" for s in stages))
    verbatim_n = (restrict_extension(t.verbatim.select("gbifID"), core.select("gbifID"))
                  .agg(F.count(F.lit(1)).alias("n"))
                  .select(F.lit("verbatim_filtered").alias("stage"), "n"))
    return counts.selectExpr(unpivot).unionByName(verbatim_n)


def compare_taxa_before_after_year(spark: SparkSession, root: str, cut: str = "2000",
                                   kingdom: str = "Animalia") -> DataFrame:
    """Per name in the filtered core: rows before and after the cut and lost/gained/kept.

    The before and after period tables are stored as stage tables."""
    t = Tables(spark, root)
    core = filtered_core(t.occurrence.select(
        "download", "line_no", "gbifID", "decimalLongitude", "decimalLatitude", "hasCoordinate",
        "hasGeospatialIssues", "stateProvince", "kingdom", "eventDate", "scientificName"), t.boundary)
    periods = split_by_period(core, cut, kingdom).select(
        "download", "line_no", "gbifID", "scientificName", "eventDate", "period")
    stage_root = shared_dir(spark, "stage")
    stored = materialize(periods, stage_root, "occurrence_periods", partition_by=["period"])
    stored.filter(F.col("period") == "before").createOrReplaceTempView("occurrence_before")
    stored.filter(F.col("period") == "after").createOrReplaceTempView("occurrence_after")
    return name_status(stored).select("scientificName", "n_before", "n_after", "status")


def coordinate_agreement(spark: SparkSession, root: str, within: float = 0.01) -> DataFrame:
    """Per dataset, how often the publisher's own coordinates lie within some degrees of the interpreted ones."""
    t, line = Tables(spark, root), ["gbifID", "download"]
    occ = valid_rows(t.occurrence.select(*line, "line_no", "datasetKey", "decimalLatitude", "decimalLongitude"))
    last = occ.groupBy(*line).agg(F.max_by(F.struct("datasetKey", F.col("decimalLatitude").alias("y"), F.col("decimalLongitude").alias("x")), "line_no").alias("o"))
    own = spark.read.parquet(table_path(root, "verbatim_location")).select(
        *line, read_degrees(F.col("verbatimLatitude"), "NS", 90).alias("own_y"), read_degrees(F.col("verbatimLongitude"), "EW", 180).alias("own_x"))
    # Rounding in binary must not part what is exactly that far apart.
    near = (F.abs(F.col("own_y") - F.col("o.y")) <= within + 1e-9) & (F.abs(F.col("own_x") - F.col("o.x")) <= within + 1e-9)
    compared = F.col("own_y").isNotNull() & F.col("own_x").isNotNull() & F.col("o.y").isNotNull() & F.col("o.x").isNotNull()
    counts = own.join(last, line).groupBy("o.datasetKey").agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(compared).alias("n_compared"), F.count_if(near).alias("n_agree"))
    return counts.withColumn("share_agree", F.when(F.col("n_compared") > 0, F.col("n_agree") / F.col("n_compared")))
