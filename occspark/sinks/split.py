"""Per-dataset split files.

Layout: ``<out>/<member>/batch=<n>/datasetKey=<key>/part-NNNNN.txt``.  A
dataset's file is the concatenation of its parts in (batch, part-number)
order; the first line of its first part is the single header.  Later
downloads are appended as new batches.  Rows are range-partitioned on
(dataset, header first, input order), so one very large dataset is written by
many tasks in parallel.  A part is written under a hidden name and renamed,
so a retried task leaves no partial part behind.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from occspark.functions.text import tsv_field
from occspark.operators.sequence import sorted_by_key, tasks_for
from occspark.sinks.files import path_exists
from occspark.sinks.package import filesystem

_PART = re.compile(r"part-(\d+)(?:-[^.]*)?(?:\.c(\d+))?")


def tsv_line(columns: list[str]) -> F.Column:
    """A row as one tab-separated line: null as empty, inner tabs and line breaks as spaces.

    The fields are rendered as one array, since an expression for each of very many columns is too much code to run fast.
    Few rows hold a tab or line break, so only those are looked through field by field.
    """
    fields = F.array(*[F.col(f"`{c}`").cast("string") for c in columns])
    blanks = F.array_join(fields, "").rlike("[\t\r\n]")
    return F.when(blanks, F.array_join(F.transform(fields, tsv_field), "\t")).otherwise(F.array_join(fields, "\t", ""))


class _PartWriter:
    """Writes the lines of one task, which come dataset by dataset, as one part for each dataset."""

    def __init__(self, path: str, key: str):
        self.fs, self.root = filesystem(path)
        self.column, self.task = key, TaskContext.get().partitionId()
        self.key = self.stream = None

    def add(self, key: str, lines: pa.Array) -> None:
        if key != self.key:
            self.close()
            folder = f"{self.root}/{self.column}={key}"
            self.fs.create_dir(folder, recursive=True)
            self.key, self.final = key, f"{folder}/part-{self.task:05d}.txt"
            self.partial = f"{folder}/.part-{self.task:05d}-{uuid.uuid4().hex[:12]}"
            self.stream = self.fs.open_output_stream(self.partial)
        self.stream.write("".join(f"{line}\n" for line in lines.to_pylist()).encode())

    def close(self) -> None:
        if self.stream is not None:
            self.stream.close()
            self.fs.move(self.partial, self.final)
            self.stream = None


def _write_by_dataset(lines: DataFrame, path: str, key: str) -> None:
    """Write sorted ``lines`` (line and a valid dataset key) as text under ``path/<key>=<value>/``.

    There is a file for each dataset, most of them small, and Spark's own writer takes longer to
    create one than to write it.
    """
    if path_exists(lines.sparkSession, path):
        raise FileExistsError(path)
    fs, root = filesystem(path)
    fs.create_dir(root, recursive=True)

    def write(batches):
        writer = _PartWriter(path, key)
        for batch in batches:
            keys = batch[key].dictionary_encode()
            codes = keys.indices.to_numpy()
            starts = np.flatnonzero(np.append(True, codes[1:] != codes[:-1])) if len(codes) else codes
            for start, end in zip(starts, np.append(starts[1:], len(codes))):
                writer.add(keys.dictionary[codes[start]].as_py(), batch["line"].slice(start, end - start))
        writer.close()
        yield pa.RecordBatch.from_pydict({"done": pa.array([True])})

    lines.mapInArrow(write, "done boolean").agg(F.count(F.lit(1))).collect()


def write_split(rows: DataFrame, path: str, columns: list[str],
                key: str = "datasetKey", order: tuple[str, ...] = ("download", "line_no"),
                partitions: int | None = None, header_keys: DataFrame | None = None, n_rows: int | None = None) -> str:
    """Write the rows of each dataset under ``path/datasetKey=<key>/`` with one header line.

    Rows are partitioned and sorted on their typed columns and rendered to
    text only afterwards, so the range partitioner's sampling pass never
    renders a line.  ``header_keys`` limits headers to those datasets (for
    appends to an existing split).  ``n_rows`` is the number of rows, if it is known.
    """
    needed = list(dict.fromkeys([key, *order, *columns]))
    data = rows.select(*[F.col(f"`{c}`") for c in needed]).withColumn("_rank", F.lit(1))
    keys = rows.select(key).distinct() if header_keys is None else header_keys.select(key).distinct()
    heads = keys.select(key, F.lit(0).alias("_rank"))
    ranked = data.unionByName(heads, allowMissingColumns=True)
    ordered = sorted_by_key(ranked, [key], ["_rank", *order], partitions or tasks_for(rows, n_rows))
    line = F.when(F.col("_rank") == 0, F.lit("\t".join(columns))).otherwise(tsv_line(columns))
    _write_by_dataset(ordered.select(line.alias("line"), key), path, key)
    return path


def write_lines(rows: DataFrame, path: str, order: list[str], header: str | None = None,
                partitions: int | None = None, line: Column | None = None,
                prepare: Callable[[DataFrame], DataFrame] | None = None) -> str:
    """Write one text line per row in ``order`` as ordered text parts, header first if given.

    ``line`` renders a row and is evaluated after the sort, so the range
    partitioner's sampling pass never renders text; without it the frame's
    ``line`` column is written.  ``prepare`` transforms the sorted rows first
    (keeping every column it is given); ``line`` then refers to its output.
    """
    render = F.col("line") if line is None else line
    body = rows.withColumn("_rank", F.lit(1))
    if header is not None:
        head = rows.sparkSession.createDataFrame([(0,)], "_rank int")
        body = body.unionByName(head, allowMissingColumns=True)
        render = F.when(F.col("_rank") == 0, F.lit(header)).otherwise(render)
    ordered = sorted_by_key(body, ["_rank"], order, partitions or tasks_for(rows))
    if prepare is not None:
        ordered = prepare(ordered)
    ordered.select(render.alias("line")).write.mode("errorifexists").text(path)
    return path


def part_files(folder: str) -> list[str]:
    """Part files of one local output folder in write order (header part first)."""
    def rank(name: str):
        m = _PART.match(name)
        return (int(m.group(1)), int(m.group(2) or 0)) if m else (1 << 62, 0)
    names = [n for n in os.listdir(folder) if n.startswith("part-")]
    return [os.path.join(folder, n) for n in sorted(names, key=rank)]


def read_assembled(folder: str) -> list[str]:
    """Lines of a local split file assembled from its parts (for checks and small reads)."""
    lines: list[str] = []
    for p in part_files(folder):
        with open(p, encoding="utf-8") as fh:
            text = fh.read()
            lines.extend(text[:-1].split("\n") if text.endswith("\n") else text.split("\n") if text else [])
    return lines
