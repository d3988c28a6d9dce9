"""What a split carries from batch to batch, so an append reads no row of earlier downloads.

Three tables stand for all rows so far: the datasets with their line counts, the first
line of each code in each dataset, and the id index.  The first two have a row for each
group and are written whole.  The id index is as long as the core: a batch stores only
the ids that it touches, and after ``MERGE_AFTER`` such changes the next one stores
all ids again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from occspark.sinks.buckets import read_bucketed, write_bucketed
from occspark.sinks.files import path_exists

ORDER = ("download", "line_no")
CODES = {"collection": "collectionCode", "institution": "institutionCode"}
MERGE_AFTER = 8
# Up to so many touched ids are broadcast to find their earlier state, more are joined by shuffle.
BROADCAST_IDS = 2_000_000


def dataset_counts(rows: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """(datasetKey, n): lines of each dataset so far."""
    counts = rows.groupBy("datasetKey").agg(F.count(F.lit(1)).alias("n"))
    if earlier is not None:
        counts = earlier.unionByName(counts).groupBy("datasetKey").agg(F.sum("n").alias("n"))
    return counts


def first_codes(valid: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """(kind, code, datasetKey, first): where each code first stands in each dataset."""
    coded = valid.select("datasetKey", F.struct(*ORDER).alias("first"), F.explode(F.array(*[
        F.struct(F.lit(kind).alias("kind"), F.col(column).alias("code")) for kind, column in CODES.items()])).alias("c"))
    rows = coded.select("c.kind", "c.code", "datasetKey", "first").where("code <> ''")
    rows = rows.groupBy("kind", "code", "datasetKey").agg(F.min("first").alias("first"))
    if earlier is not None:
        rows = earlier.unionByName(rows).groupBy("kind", "code", "datasetKey").agg(F.min("first").alias("first"))
    return rows


def touched_ids(rows: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """(gbifID, keys, last): the datasets that claim each id of ``rows`` so far, and its last line with its dataset."""
    own = rows.repartition("gbifID").groupBy("gbifID").agg(
        F.collect_set("datasetKey").alias("keys"), F.max(F.struct(*ORDER, "datasetKey")).alias("last"))
    if earlier is None:
        return own
    ids = rows.select("gbifID").distinct()
    known = earlier.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "gbifID", "left_semi")
    both = own.unionByName(known).groupBy("gbifID").agg(F.flatten(F.collect_list("keys")).alias("keys"), F.max("last").alias("last"))
    return both.withColumn("keys", F.array_distinct("keys"))


def id_state(spark: SparkSession, folders: list[str]) -> DataFrame:
    """The id index of all batches (gbifID, keys, last): the last whole one, with later changes in place."""
    whole = max(i for i, folder in enumerate(folders) if path_exists(spark, f"{folder}/ids"))
    state = read_bucketed(spark, f"{folders[whole]}/ids")
    for folder in folders[whole + 1:]:
        changes = spark.read.parquet(f"{folder}/id_changes")
        state = state.join(changes.select("gbifID"), "gbifID", "left_anti").unionByName(changes)
    return state


def store_ids(rows: DataFrame, folder: str, folders: list[str]) -> DataFrame:
    """Store the ids that ``rows`` touch in a new batch, or all ids when it is time to merge; return the stored ones."""
    spark = rows.sparkSession
    earlier = id_state(spark, folders) if folders else None
    touched = touched_ids(rows, earlier)
    changes = sum(path_exists(spark, f"{f}/id_changes") for f in folders) - MERGE_AFTER * sum(path_exists(spark, f"{f}/ids") for f in folders[1:])
    if earlier is not None and changes < MERGE_AFTER:
        touched.write.parquet(f"{folder}/id_changes")
        return spark.read.parquet(f"{folder}/id_changes")
    if earlier is not None:
        touched = earlier.join(touched.select("gbifID"), "gbifID", "left_anti").unionByName(touched)
    return write_bucketed(touched, f"{folder}/ids", "gbifID")


def as_index(ids: DataFrame) -> DataFrame:
    """(gbifID, datasetKey, n_keys) of stored ids."""
    return ids.select("gbifID", F.col("last.datasetKey").alias("datasetKey"), F.size("keys").cast("bigint").alias("n_keys"))
