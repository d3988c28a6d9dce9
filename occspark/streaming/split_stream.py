"""Streaming split: occurrence files arrive in a folder and are split as they come.

Each micro-batch validates dataset keys, quarantines rejects, numbers the
valid rows within their datasets after the lines already written, and appends
them to the per-dataset files (a header only for datasets seen for the first
time).  The running line count per dataset is a small table carried from
batch to batch.

Exactly-once output: a batch writes under a fresh folder and then commits by
creating ``_commits/<batch id>``, which must not exist yet.  A batch replayed
after a restart finds its commit and is skipped, so a restart neither loses
nor repeats a line; Structured Streaming's own checkpoint tracks which files
each batch read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from occspark.operators.quality import quarantine, validate_keys
from occspark.operators.sequence import number_within_key
from occspark.sinks.commits import commit, committed, is_committed, new_batch_folder, newest
from occspark.sinks.split import tsv_line, write_lines, write_split
from occspark.sinks.stage import stored

ORDER = ["download", "line_no"]
# Per-dataset position tables up to this many rows are broadcast; larger ones are shuffled.
BROADCAST_COUNTS = 1_000_000


def _process_batch(out: str, columns: list[str]):
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if is_committed(spark, out, batch_id):
            return
        before = newest(spark, out)
        folder = new_batch_folder(out, batch_id)
        valid, _ = validate_keys(batch)
        # Each pass over a batch reads its files again with all columns, so what is counted or sorted is stored first.
        rejects = stored(quarantine(batch), "rejected")
        header = None if before else "\t".join([*columns, "quote_count"])
        write_lines(rejects, f"{folder}/occurrence_error", ORDER, header=header,
                    line=F.concat_ws("\t", tsv_line(columns), F.col("quote_count").cast("string")))
        if before:
            counts = spark.read.parquet(f"{before}/counts")
        else:
            counts = spark.createDataFrame([], "datasetKey string, n bigint")
        numbered = number_within_key(valid.select("datasetKey", "gbifID", *ORDER), ["datasetKey"], ORDER)
        base = counts.withColumnRenamed("n", "_base")
        # one row per dataset seen so far: broadcast only while that stays small
        base = F.broadcast(base) if base.count() <= BROADCAST_COUNTS else base
        numbered = (numbered.join(base, "datasetKey", "left")
                    .withColumn("seq", F.col("seq") + F.coalesce("_base", F.lit(0))).drop("_base"))
        numbered.write.parquet(f"{folder}/rows")
        latest = stored(spark.read.parquet(f"{folder}/rows").groupBy("datasetKey")
                        .agg(F.max("seq").alias("n"), F.count(F.lit(1)).alias("added")), "dataset-counts")
        counts.join(latest.select("datasetKey"), "datasetKey", "left_anti").unionByName(latest.select("datasetKey", "n")) \
            .write.parquet(f"{folder}/counts")
        # A dataset is new if all its lines so far came with this batch.
        write_split(valid, f"{folder}/occurrence", columns, header_keys=latest.where("n = added"),
                    n_rows=latest.agg(F.coalesce(F.sum("added"), F.lit(0))).first()[0])
        commit(spark, out, batch_id, folder)
    return run


def parquet_stream(spark: SparkSession, source: str, schema: StructType, files_per_batch: int | None) -> DataFrame:
    """Parquet files arriving in ``source``, so many in a batch, or all that have arrived."""
    reader = spark.readStream.schema(schema)
    return (reader if files_per_batch is None else reader.option("maxFilesPerTrigger", files_per_batch)).parquet(source)


def start_stream_split(spark: SparkSession, source: str, schema: StructType, out: str,
                       checkpoint: str, files_per_batch: int | None = 1, available_now: bool = True):
    """Start the streaming split of Parquet files arriving in ``source`` into ``out``.

    A batch puts its rows in order, and follows what came before.  Without ``files_per_batch`` it takes
    all files that have arrived, so a large download may come in many files written at a time.
    """
    stream = parquet_stream(spark, source, schema, files_per_batch)
    writer = (stream.writeStream.foreachBatch(_process_batch(out, [f.name for f in schema.fields]))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def split_rows(spark: SparkSession, out: str) -> DataFrame:
    """All committed split rows: (datasetKey, seq, gbifID, download, line_no)."""
    folders = [f"{folder}/rows" for _, folder in committed(spark, out)]
    if not folders:
        return spark.createDataFrame([], "datasetKey string, seq bigint, gbifID bigint, download int, line_no bigint")
    return spark.read.parquet(*folders).select("datasetKey", "seq", "gbifID", *ORDER)
