"""Streaming jobs over small files staged one by one, with a restart in the middle."""

import time

from pyspark.sql import functions as F
from occspark.session import shared_dir
from occspark.streaming.split_stream import _process_batch, split_rows, start_stream_split

K1 = "aaaaaaaa-0000-4000-8000-00000000000a"
K2 = "bbbbbbbb-0000-4000-8000-00000000000b"


def _stage(df, source):
    df.coalesce(1).write.mode("append").parquet(source)
    time.sleep(1.1)


def test_stream_split_restart_equals_batch(spark):
    rows = [(i, d, i, [K1, K2, "bad", K1][i % 4], "x") for d in (1, 2, 3) for i in range(d * 10, d * 10 + 10)]
    core = spark.createDataFrame(rows, "gbifID long, download int, line_no long, datasetKey string, note string")
    work = shared_dir(spark, "test")
    source, out, ckpt = f"{work}/source", f"{work}/out", f"{work}/ckpt"
    _stage(core.filter("download = 1"), source)
    _stage(core.filter("download = 2"), source)
    start_stream_split(spark, source, core.schema, out, ckpt).awaitTermination(600)
    _stage(core.filter("download = 3"), source)
    start_stream_split(spark, source, core.schema, out, ckpt).awaitTermination(600)
    start_stream_split(spark, source, core.schema, out, ckpt).awaitTermination(600)   # nothing new
    got = sorted(tuple(r) for r in split_rows(spark, out).collect())
    expected = []
    for key in (K1, K2):
        mine = sorted((r for r in rows if r[3] == key), key=lambda r: (r[1], r[2]))
        expected += [(key, i + 1, r[0], r[1], r[2]) for i, r in enumerate(mine)]
    assert got == sorted(expected)


def test_a_batch_is_read_few_times(spark):
    rows = [(1, 1, 1, K1), (1, 1, 1, K1), (None, 1, 2, K2), (3, 1, 3, None), (4, 1, 4, "bad"), (5, 1, 5, K1)]
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch
    core = spark.createDataFrame(rows, "gbifID long, download int, line_no long, datasetKey string")
    out = shared_dir(spark, "test")
    _process_batch(out, core.columns)(core.mapInArrow(count, core.schema), 0)
    # Once for the rejected rows, and twice for each sort: the positions and the files.
    assert read.value == 5 * len(rows)
    assert sorted(tuple(r) for r in split_rows(spark, out).collect()) == [(K1, 1, 1, 1, 1), (K1, 2, 1, 1, 1), (K1, 3, 5, 1, 5), (K2, 1, None, 1, 2)]


def test_a_download_may_arrive_in_many_files(spark):
    core = spark.range(40).selectExpr("id as gbifID", "cast(1 + id div 20 as int) as download", "100 - id as line_no", f"'{K1}' as datasetKey")
    work = shared_dir(spark, "test")
    for download in (1, 2):
        core.where(F.col("download") == download).repartition(5).write.mode("append").parquet(f"{work}/source")
        start_stream_split(spark, f"{work}/source", core.schema, f"{work}/out", f"{work}/ckpt", files_per_batch=None).awaitTermination(600)
    got = [r["gbifID"] for r in split_rows(spark, f"{work}/out").orderBy("seq").collect()]
    assert got == [*range(19, -1, -1), *range(39, 19, -1)]
