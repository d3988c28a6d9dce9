"""Dataset-key validation and the quarantine of rejected rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from occspark.functions.keys import is_valid_key
from occspark.functions.text import row_quote_count


def validate_keys(df: DataFrame, key: str = "datasetKey") -> tuple[DataFrame, DataFrame]:
    """Split rows into (valid, rejected) by the dataset-key rule; together they are the input."""
    ok = is_valid_key(key)
    return df.filter(ok), df.filter(~ok)


def valid_rows(df: DataFrame, key: str = "datasetKey") -> DataFrame:
    return df.filter(is_valid_key(key))


def quarantine(df: DataFrame, key: str = "datasetKey") -> DataFrame:
    """Rejected rows with ``quote_count``, the number of '"' over all their string columns."""
    rejected = df.filter(~is_valid_key(key))
    return rejected.withColumn("quote_count", row_quote_count(df))


def harvest_keys(occurrence: DataFrame, key: str = "datasetKey") -> DataFrame:
    """Distinct valid dataset keys of a harvest: the datasets that get archives."""
    return valid_rows(occurrence.select(key), key).distinct()
