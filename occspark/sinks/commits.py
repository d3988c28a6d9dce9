"""Commit log for micro-batch outputs written from ``foreachBatch``.

``foreachBatch`` may run a batch again after a failure.  A batch writes its
output under a fresh folder and then creates ``_commits/<batch id>`` naming
that folder; the marker is created only if absent, so the first finished
attempt wins and readers only ever see committed folders.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from occspark.sinks.files import data_files, path_exists, write_small_file


def marker(out: str, batch_id: int) -> str:
    return f"{out}/_commits/{batch_id:010d}"


def is_committed(spark: SparkSession, out: str, batch_id: int) -> bool:
    return path_exists(spark, marker(out, batch_id))


def new_batch_folder(out: str, batch_id: int) -> str:
    return f"{out}/batches/{batch_id:010d}-{uuid.uuid4().hex[:10]}"


def commit(spark: SparkSession, out: str, batch_id: int, folder: str) -> None:
    write_small_file(spark, marker(out, batch_id), folder)


def committed(spark: SparkSession, out: str) -> list[tuple[int, str]]:
    """(batch id, folder) of every committed batch, in batch order (one small row per batch)."""
    commits = f"{out}/_commits"
    if not path_exists(spark, commits):
        return []
    files = spark.read.text(commits, wholetext=True).select(
        F.regexp_extract(F.input_file_name(), r"/(\d+)$", 1).cast("long").alias("id"), "value")
    return sorted((int(r["id"]), r["value"].strip()) for r in files.collect())


def last_commit(spark: SparkSession, out: str) -> tuple[int, str] | None:
    """Number and text of the last commit; only its marker is read."""
    commits = f"{out}/_commits"
    markers = data_files(spark, commits) if path_exists(spark, commits) else []
    if not markers:
        return None
    return int(markers[-1].rpartition("/")[2]), spark.read.text(markers[-1], wholetext=True).first()["value"].strip()


def newest(spark: SparkSession, out: str) -> str | None:
    """The folder of the last committed batch."""
    last = last_commit(spark, out)
    return last[1] if last else None
