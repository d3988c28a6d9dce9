"""Positions of rows within a key, computed without gathering a key into one task.

A window partitioned by dataset would send every row of the largest dataset
(which may hold a third of a harvest) to a single task.  Instead the rows are
range-partitioned on (key, order), which splits a hot key over many tasks,
and tagged with ``monotonically_increasing_id``; inside a partition the tags
of one key are consecutive.  A small per-(key, partition) table of counts
gives each block its offset, and the position is offset + rank in block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from occspark.session import shared_dir

# Blocks (key, partition) beyond this count are joined by shuffle instead of broadcast.
BROADCAST_BLOCKS = 1_000_000
# Wide rows that one task sorts and writes at most.
TASK_ROWS = 100_000


def tasks_for(rows: DataFrame, n_rows: int | None = None) -> int | None:
    """How many tasks should sort wide ``rows``, or None if the session's number is enough."""
    needed = -(-(rows.count() if n_rows is None else n_rows) // TASK_ROWS)
    return needed if needed > int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) else None


def sorted_by_key(df: DataFrame, key_cols: list[str], order_cols: list[str],
                  partitions: int | None = None) -> DataFrame:
    """Range-partition and sort on (keys, order); partition ``i`` precedes ``i + 1``.

    Without ``partitions`` the session decides, and adaptive execution merges small neighbours.
    """
    cols = [*key_cols, *order_cols]
    ranged = df.repartitionByRange(partitions, *cols) if partitions else df.repartitionByRange(*cols)
    return ranged.sortWithinPartitions(*cols)


def number_within_key(df: DataFrame, key_cols: list[str], order_cols: list[str],
                      seq_col: str = "seq", partitions: int | None = None,
                      sorted_input: DataFrame | None = None) -> DataFrame:
    """Add ``seq``: the 1-based position of each row within its key, in ``order_cols`` order.

    Ties in ``order_cols`` get distinct consecutive positions.  The tagged rows
    are written once as a table in the session's shared checkpoint folder and
    read back, so both passes see the same tags, also after a lost executor.
    (A reliable ``checkpoint()`` would compute the sorted rows twice: once for
    the action and once to write the checkpoint files.)
    """
    base = sorted_input if sorted_input is not None else sorted_by_key(df, key_cols, order_cols, partitions)
    spark = df.sparkSession
    path = f"{shared_dir(spark, 'positions')}/tagged"
    base.withColumn("_tag", F.monotonically_increasing_id()).write.parquet(path)
    tagged = spark.read.parquet(path)
    block = F.shiftright(F.col("_tag"), 33)
    blocks = (tagged.groupBy(*key_cols, block.alias("_block"))
              .agg(F.min("_tag").alias("_first"), F.count(F.lit(1)).alias("_n")))
    before = Window.partitionBy(*key_cols).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    if blocks.count() <= BROADCAST_BLOCKS:
        blocks = F.broadcast(blocks)
    out = (tagged.withColumn("_block", block)
           .join(blocks, on=[*key_cols, "_block"], how="inner")
           .withColumn(seq_col, (F.col("_offset") + F.col("_tag") - F.col("_first") + 1).cast("bigint")))
    return out.drop("_tag", "_block", "_first", "_offset")


def rank_rows(df: DataFrame, order_cols: list[str], rank_col: str = "rank",
              partitions: int | None = None) -> DataFrame:
    """Add a 1-based rank over the whole frame in ``order_cols`` order (ties get distinct ranks).

    Uses the same range-partitioned numbering as :func:`number_within_key`, so
    no single task ever holds all rows.
    """
    keyed = df.withColumn("_all", F.lit(0))
    return number_within_key(keyed, ["_all"], order_cols, rank_col, partitions).drop("_all")
