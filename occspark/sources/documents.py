"""Index lines, registry documents and archive sidecars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from occspark.operators.indexes import parse_index_lines
from occspark.sinks.files import qualified


def read_index(spark: SparkSession, path: str, kind: str = "code") -> DataFrame:
    """Read index lines.

    ``code``: ``code:key|key`` lines as (code, datasetKeys); ``dataset``:
    ``key:id,id`` lines as (datasetKey, ids); ``id``: ``id:key`` lines as
    (gbifID, datasetKey); ``keys``: bare keys, one per line (retry lists).
    Lines split at the last colon, so codes holding ':' survive.
    """
    lines = spark.read.text(path)
    if kind == "code":
        return parse_index_lines(lines, "value", "code", "datasetKeys", "|")
    if kind == "dataset":
        parsed = parse_index_lines(lines, "value", "datasetKey", "_ids", ",")
        return parsed.select("datasetKey", F.transform("_ids", lambda x: x.cast("bigint")).alias("ids"))
    if kind == "id":
        parsed = parse_index_lines(lines, "value", "_id", "_keys", "|")
        return parsed.select(F.col("_id").cast("bigint").alias("gbifID"), F.get("_keys", 0).alias("datasetKey"))
    if kind == "keys":
        return lines.select(F.trim("value").alias("datasetKey")).filter(F.col("datasetKey") != "")
    raise ValueError(f"unknown index kind {kind!r}")


def scan_registry(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Registry documents (JSON lines) read with a fixed nested schema, never inferred."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


def scan_sidecars(spark: SparkSession, path: str, download: int) -> DataFrame:
    """Documents of one unpacked download as (download, path, datasetKey, content).

    ``path`` is relative to the download folder, however that folder is named; dataset
    documents take their key from the file name ``dataset/<key>.xml``.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.xml").load(path))
    base = qualified(spark, path).rstrip("/") + "/"
    rel = F.expr(f"substring(path, {len(base) + 1})")
    key = F.regexp_extract(rel, r"^dataset/([^/]+)[.]xml$", 1)
    return files.select(F.lit(download).alias("download"), rel.alias("path"),
                        F.when(key != "", key).alias("datasetKey"), "content")
