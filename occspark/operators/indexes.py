"""Per-dataset and per-code indexes of a split, and its one-row summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from occspark.functions.keys import is_valid_key
from occspark.operators.quality import valid_rows

ORDER = ("download", "line_no")


def dataset_ids(occurrence: DataFrame, order: tuple[str, ...] = ORDER,
                key: str = "datasetKey", id_col: str = "gbifID") -> DataFrame:
    """(datasetKey, n, ids): every record id of a dataset in input order, repeats kept.

    The list is the whole dataset in one row, as the dataset index line needs;
    collection runs map-side and only the final merge sees the whole list.
    """
    valid = valid_rows(occurrence.select(key, id_col, *order), key)
    grouped = valid.groupBy(key).agg(F.collect_list(F.struct(*order, id_col)).alias("_items"))
    return grouped.select(
        key,
        F.size("_items").cast("bigint").alias("n"),
        F.transform(F.array_sort("_items"), lambda it: it[id_col]).alias("ids"))


def code_index(occurrence: DataFrame, code_col: str, order: tuple[str, ...] = ORDER,
               key: str = "datasetKey") -> DataFrame:
    """(code, n_datasets, datasetKeys): distinct datasets per non-empty code, in order of
    their first row with that code.  Codes are compared exactly."""
    valid = valid_rows(occurrence.select(code_col, key, *order), key)
    coded = valid.filter(F.col(code_col).isNotNull() & (F.col(code_col) != ""))
    firsts = coded.groupBy(code_col, key).agg(F.min(F.struct(*order)).alias("first"))
    return in_order_of_appearance(firsts, code_col, key)


def in_order_of_appearance(firsts: DataFrame, code_col: str, key: str = "datasetKey") -> DataFrame:
    """(code, n_datasets, datasetKeys) from the first line (``first``) of each code in each dataset."""
    grouped = firsts.groupBy(code_col).agg(F.collect_list(F.struct("first", key)).alias("_items"))
    return grouped.select(
        code_col,
        F.size("_items").cast("bigint").alias("n_datasets"),
        F.transform(F.array_sort("_items"), lambda it: it[key]).alias("datasetKeys"))


def split_summary(occurrence: DataFrame, key: str = "datasetKey",
                  collection: str = "collectionCode", institution: str = "institutionCode") -> DataFrame:
    """One row: n_rows, n_valid, n_rejected and distinct datasets, collections and
    institutions among valid rows (null and empty codes left out)."""
    ok = is_valid_key(key)

    def code(c: str):
        return F.when(ok & (F.col(c) != ""), F.col(c))

    return occurrence.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(ok).alias("n_valid"),
        F.count_if(~ok).alias("n_rejected"),
        F.count_distinct(F.when(ok, F.col(key))).alias("n_datasets"),
        F.count_distinct(code(collection)).alias("n_collections"),
        F.count_distinct(code(institution)).alias("n_institutions"))


def index_lines(index: DataFrame, ids: DataFrame, collections: DataFrame,
                institutions: DataFrame) -> DataFrame:
    """(kind, key, line) for the four index files; ``line`` is ``key:value``.

    Ids map to one dataset, dataset lines join ids with ',', code lines join
    datasets with '|'.
    """
    parts = [
        index.select(F.lit("id").alias("kind"), F.col("gbifID").cast("string").alias("key"),
                     F.col("datasetKey").alias("value")),
        ids.select(F.lit("dataset").alias("kind"), F.col("datasetKey").alias("key"),
                   F.array_join(F.transform("ids", lambda i: i.cast("string")), ",").alias("value")),
        collections.select(F.lit("collection").alias("kind"), F.col("collectionCode").alias("key"),
                           F.array_join("datasetKeys", "|").alias("value")),
        institutions.select(F.lit("institution").alias("kind"), F.col("institutionCode").alias("key"),
                            F.array_join("datasetKeys", "|").alias("value")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("kind", "key", F.concat_ws(":", "key", "value").alias("line"))


def parse_index_lines(lines: DataFrame, line_col: str = "value",
                      key_name: str = "code", values_name: str = "datasetKeys",
                      sep: str = "|") -> DataFrame:
    """Split ``key:v1<sep>v2...`` lines at the last colon, so keys holding ':' survive."""
    line = F.col(line_col)
    key = F.regexp_extract(line, r"(?s)\A(.*):", 1)
    rest = F.regexp_extract(line, r"(?s):([^:]*)\z", 1)
    values = F.when(rest == "", F.array().cast("array<string>")).otherwise(
        F.split(rest, "\\" + sep if sep in "|.^$*+?()[]{}\\" else sep, -1))
    return lines.filter(line.contains(":")).select(key.alias(key_name), values.alias(values_name))
