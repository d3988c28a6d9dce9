"""Live progress view over ledger rows as they arrive.

The stream drops rows logged twice (state keeps the rows seen), then keeps
per (stage, dataset) the highest attempt, the status of that attempt's latest
row and the number of distinct rows.  Each micro-batch writes the complete,
small view to its own folder and commits it; the newest commit is the
current view.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from occspark.sinks.commits import commit, committed, is_committed, new_batch_folder
from occspark.streaming.split_stream import parquet_stream


def ledger_status_stream(events: DataFrame) -> DataFrame:
    """Streaming aggregation of ledger events into the latest status per stage and dataset."""
    distinct = events.select("stage", "datasetKey", "attempt", "status", "logged_at").dropDuplicates()
    return distinct.groupBy("stage", "datasetKey").agg(
        F.max("attempt").alias("last_attempt"),
        F.max_by("status", F.struct("attempt", "logged_at")).alias("last_status"),
        F.count(F.lit(1)).alias("n_events"))


def start_ledger_status(spark: SparkSession, source: str, schema: StructType, out: str,
                        checkpoint: str, available_now: bool = True, files_per_batch: int | None = 1):
    events = parquet_stream(spark, source, schema, files_per_batch)

    def write(batch: DataFrame, batch_id: int) -> None:
        if is_committed(batch.sparkSession, out, batch_id):
            return
        folder = new_batch_folder(out, batch_id)
        batch.write.parquet(folder)
        commit(batch.sparkSession, out, batch_id, folder)

    writer = (ledger_status_stream(events).writeStream.outputMode("complete")
              .foreachBatch(write).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_view(spark: SparkSession, out: str) -> DataFrame:
    """The newest committed complete view written by :func:`start_ledger_status`."""
    done = committed(spark, out)
    if not done:
        return spark.createDataFrame(
            [], "stage string, datasetKey string, last_attempt int, last_status string, n_events bigint")
    return spark.read.parquet(done[-1][1])
