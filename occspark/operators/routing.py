"""The record-id index and the routing of extension rows to datasets.

The index maps each record id of a valid occurrence row to the dataset of its
last valid line in input order; it is as long as the core, so it is always
joined by shuffle on ``gbifID`` and never broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from occspark.operators.quality import valid_rows

ORDER = ("download", "line_no")


def id_index(occurrence: DataFrame, order: tuple[str, ...] = ORDER,
             key: str = "datasetKey", id_col: str = "gbifID") -> DataFrame:
    """(gbifID, datasetKey, n_keys): dataset of the last valid line per id and the number
    of distinct datasets that claimed the id.

    Ids are nearly unique, so a map-side partial aggregate would save little;
    the narrow rows are shuffled once on the id and both aggregation levels
    run inside that partitioning.
    """
    valid = valid_rows(occurrence.select(id_col, key, *order), key)
    per_pair = (valid.repartition(id_col).groupBy(id_col, key)
                .agg(F.max(F.struct(*order)).alias("_last")))
    return per_pair.groupBy(id_col).agg(
        F.max_by(key, "_last").alias(key),
        F.count(F.lit(1)).alias("n_keys"))


def route(extension: DataFrame, index: DataFrame, id_col: str = "gbifID",
          key: str = "datasetKey") -> DataFrame:
    """Extension rows with the dataset of their record; rows of unknown ids drop out.

    The index has one row per id, so rows are never multiplied.
    """
    return extension.join(index.select(id_col, key), on=id_col, how="inner")


def orphans(extension: DataFrame, index: DataFrame, id_col: str = "gbifID") -> DataFrame:
    """Extension rows whose record id is not in the index."""
    return extension.join(index.select(id_col), on=id_col, how="left_anti")


def orphan_counts(extensions: dict[str, DataFrame], index: DataFrame,
                  id_col: str = "gbifID") -> DataFrame:
    """(extension, gbifID, n_rows) for ids present in an extension but not in the index.

    Extension rows are counted per id before the anti join, so the shuffle
    carries one row per id rather than one per media or verbatim line.
    """
    parts = []
    for name, ext in extensions.items():
        per_id = ext.groupBy(id_col).agg(F.count(F.lit(1)).alias("n_rows"))
        parts.append(orphans(per_id, index, id_col)
                     .select(F.lit(name).alias("extension"), id_col, "n_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def datasets_with_media(routed_media: DataFrame, key: str = "datasetKey") -> DataFrame:
    """(datasetKey, n_media) for datasets with at least one routed media row."""
    return routed_media.groupBy(key).agg(F.count(F.lit(1)).alias("n_media"))


def restrict_extension(extension: DataFrame, core: DataFrame, id_col: str = "gbifID") -> DataFrame:
    """Extension rows whose id is among the core's ids, each kept at most once."""
    return extension.join(core.select(id_col), on=id_col, how="left_semi")


def trace_records(extension: DataFrame, occurrence: DataFrame, ids: DataFrame,
                  id_col: str = "gbifID", key: str = "datasetKey") -> DataFrame:
    """Extension rows of the given ids with the dataset their id routes to (null if none).

    Only the core rows of these ids are indexed."""
    ids = ids.select(id_col).distinct()
    hits = extension.join(ids, on=id_col, how="left_semi")
    index = id_index(occurrence.join(ids, on=id_col, how="left_semi"))
    return hits.join(index.select(id_col, key), on=id_col, how="left")
