"""Turn raw documents into packed training sequences, stage by stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from occspark.llm import decontamination, lines, packing, quality, simhash
from occspark.llm.tables import read_table
from occspark.sinks.stage import stored


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality model rejects."""
    model = quality.train_quality(docs, read_table(spark, sf_dir, "labels"))
    return quality.score_quality(docs, model).where(F.col("predicted") == 1).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take repeated lines out of the texts; no document is dropped."""
    cleaned = lines.remove_repeated_lines(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicates keep one row, that with the smallest id; one without an id only if no row has one."""
    # Ids can be missing or repeated, so rows are told apart by a number, which is stored to stay the same.
    rows = stored(docs.withColumn("_number", F.monotonically_increasing_id()), "numbered-documents")
    groups = simhash.near_duplicates(rows.select(F.col("_number").alias("doc_id"), "text"))
    best = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_number"))
    kept = (rows.select("doc_id", "_number").join(groups.select(F.col("doc_id").alias("_number"), "component_id"), "_number")
            .groupBy("component_id").agg(best.alias("best")).select("best._number"))
    return rows.join(kept, "_number", "left_semi").select(docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain benchmark items."""
    found = decontamination.with_benchmark_items(docs, read_table(spark, sf_dir, "benchmark"))
    return found.where(F.size("items") == 0).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize what is left and lay it out in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each starts from the stored result of the one before."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
