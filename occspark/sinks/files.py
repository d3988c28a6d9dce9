"""Small files and folder listings through Hadoop's file system API, for any shared store."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    found = jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def write_small_file(spark: SparkSession, path: str, text: str, replace: bool = False) -> None:
    fs, found = _located(spark, path)
    stream = fs.create(found, replace)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, found = _located(spark, path)
    return fs.exists(found)


def data_files(spark: SparkSession, path: str) -> list[str]:
    """The data files of a written folder in name order, or the path itself if it is a file."""
    fs, found = _located(spark, path)
    if fs.getFileStatus(found).isFile():
        return [path]
    names = (s.getPath() for s in fs.listStatus(found) if s.isFile())
    return sorted(str(p) for p in names if not p.getName().startswith(("_", ".")))


def first_data_file(spark: SparkSession, path: str) -> str | None:
    """The first data file in name order that is not empty; only names and sizes are read."""
    for name in data_files(spark, path):
        fs, found = _located(spark, name)
        if fs.getFileStatus(found).getLen():
            return name
    return None


def qualified(spark: SparkSession, path: str) -> str:
    """The full URI of a path, however it was written."""
    fs, found = _located(spark, path)
    return fs.makeQualified(found).toString()
