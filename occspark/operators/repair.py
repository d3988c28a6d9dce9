"""Type repairs before export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType


def booleans_to_text(df: DataFrame, keep_prefix: str = "has") -> tuple[DataFrame, list[str]]:
    """Cast boolean columns not named ``keep_prefix...`` (case-sensitive) to 'true'/'false'.

    Nulls stay null and the column order is kept; returns the frame and the
    changed column names.  It is one projection, so nothing is rewritten twice.
    """
    changed = [f.name for f in df.schema.fields
               if isinstance(f.dataType, BooleanType) and not f.name.startswith(keep_prefix)]
    cols = [F.col(f"`{c}`").cast("string").alias(c) if c in changed else F.col(f"`{c}`")
            for c in df.columns]
    return df.select(*cols), changed
