"""Dataset-key validation.

A usable dataset key is five groups of ASCII letters or digits of lengths
8-4-4-4-12 joined by '-', matched as is: case is kept, nothing is trimmed, and
letters beyond hex are allowed.  ``\\A`` and ``\\z`` anchor the whole value,
because Java's ``$`` would also accept a trailing newline.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATASET_KEY_REGEX = (r"\A[A-Za-z0-9]{8}-[A-Za-z0-9]{4}-[A-Za-z0-9]{4}"
                     r"-[A-Za-z0-9]{4}-[A-Za-z0-9]{12}\z")


def is_valid_key(col: Column | str = "datasetKey") -> Column:
    """True for a usable dataset key; false for null, empty and malformed values."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.rlike(DATASET_KEY_REGEX), F.lit(False))


def uid_number(col: Column | str) -> Column:
    """Numeric part of a catalog uid such as ``dr12`` or ``dp3`` (null when absent)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_extract(c, r"^[A-Za-z]+([0-9]+)$", 1).try_cast("bigint")
