"""Stage tables: named intermediate results stored as Parquet.

Each store writes new folders and then one commit that names the current version of every
stage under the root.  Replacing a stage so never deletes what an earlier run wrote, a reader
of the old version is never disturbed, and a new session finds the current one.  Stages that
belong together are replaced together: a run that stops on the way leaves them all as they were.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from occspark.session import shared_dir
from occspark.sinks.commits import commit, last_commit


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back, so it is computed once."""
    path = f"{shared_dir(df.sparkSession, purpose)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_all(stages: dict[str, DataFrame], root: str, partition_by: list[str] | None = None) -> dict[str, DataFrame]:
    """Write all ``stages`` under ``root`` and make them current in one commit; return them read back.

    Temp views of their names refer to the new versions too.
    """
    spark, root = next(iter(stages.values())).sparkSession, root.rstrip("/")
    number, text = last_commit(spark, root) or (-1, "{}")
    versions = {name: f"{name}-{uuid.uuid4().hex[:12]}" for name in stages}
    for name, df in stages.items():
        df.write.mode("errorifexists").partitionBy(*partition_by or []).parquet(f"{root}/{versions[name]}")
    # The marker must be new: of two runs at a time, the later one fails instead of undoing the other's stages.
    commit(spark, root, number + 1, json.dumps(json.loads(text) | versions))
    current = {name: read_stage(spark, root, name) for name in stages}
    for name, df in current.items():
        df.createOrReplaceTempView(name)
    return current


def materialize(df: DataFrame, root: str, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """:func:`materialize_all` for one stage."""
    return materialize_all({name: df}, root, partition_by)[name]


def stage_names(spark: SparkSession, root: str) -> set[str]:
    """Stages that have a current version."""
    return set(json.loads((last_commit(spark, root.rstrip("/")) or (0, "{}"))[1]))


def read_stage(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The current version of a stage table, from any session."""
    root = root.rstrip("/")
    return spark.read.parquet(f"{root}/{json.loads(last_commit(spark, root)[1])[name]}")
