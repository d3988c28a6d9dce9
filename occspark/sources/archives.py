"""Packaged dataset archives read back as tables."""

from __future__ import annotations

import io
import zipfile

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from occspark.sinks.package import filesystem
from occspark.sinks.stage import stored

MEMBERS = ("occurrence.txt", "verbatim.txt", "multimedia.txt")
FIELDS = ("gbifID", "download", "line_no")
# Lines that a task hands over at once.
BATCH_LINES = 50_000


def scan_archives(spark: SparkSession, folder: str) -> DataFrame:
    """(datasetKey, member, gbifID, download, line_no) of every data line of every ``<key>.zip``.

    Members are read as streams, so no archive has to fit into memory, and are dealt over as
    many tasks as a shuffle has, however many archives there are.  Fields are found by the
    header; those a member lacks are null.
    """
    found = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(folder)
    listed = (found.select("path", F.explode(F.array(*[F.lit(m) for m in MEMBERS])).alias("member"))
              .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "path", "member"))
    schema = pa.schema([("datasetKey", pa.string()), ("member", pa.string()), *((f, pa.int64()) for f in FIELDS)])

    def read(batches):
        for batch in batches:
            for row in batch.to_pylist():
                fs, path = filesystem(row["path"])
                key = path.rsplit("/", 1)[-1].removesuffix(".zip")
                with fs.open_input_file(path) as raw, zipfile.ZipFile(raw) as archive:
                    if row["member"] not in archive.namelist():
                        continue
                    with io.TextIOWrapper(archive.open(row["member"]), encoding="utf-8", newline="\n") as lines:
                        header = next(lines, "").rstrip("\n").split("\t")
                        at = [header.index(f) if f in header else None for f in FIELDS]
                        rows: list[list] = []
                        for line in lines:
                            fields = line.rstrip("\n").split("\t")
                            rows.append([None if i is None or not fields[i] else int(fields[i]) for i in at])
                            if len(rows) == BATCH_LINES:
                                yield as_batch(key, row["member"], rows)
                                rows = []
                        yield as_batch(key, row["member"], rows)

    def as_batch(key: str, member: str, rows: list[list]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [[]] * len(FIELDS)
        return pa.RecordBatch.from_arrays([pa.array([v] * len(rows), pa.string()) for v in (key, member)]
                                          + [pa.array(c, pa.int64()) for c in columns], schema=schema)

    return listed.mapInArrow(read, "datasetKey string, member string, gbifID long, download long, line_no long")


def load_dataset_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Each core record of the archives in ``folder`` with its verbatim and media rows in the same archive."""
    lines = stored(scan_archives(spark, folder), "archive-lines")
    core = lines.where("member = 'occurrence.txt'")
    counts = (lines.where("member <> 'occurrence.txt'").groupBy("datasetKey", "gbifID")
              .agg(F.count_if(F.col("member") == "verbatim.txt").alias("n_verbatim"), F.count_if(F.col("member") == "multimedia.txt").alias("n_media")))
    return (core.join(counts, ["datasetKey", "gbifID"], "left")
            .select("datasetKey", "gbifID", F.col("download").cast("int").alias("download"), "line_no",
                    F.coalesce("n_verbatim", F.lit(0)).alias("n_verbatim"), F.coalesce("n_media", F.lit(0)).alias("n_media")))
