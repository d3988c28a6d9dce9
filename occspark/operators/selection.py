"""Row selections used by the download queries, exports and checks."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Spellings of the study area's state name accepted for records without coordinates.
REGION_SPELLINGS = ("Northland", "NORTHLAND", "northland", "Northland (State)")

# Administrative area code of the study area.
ADMIN_AREA = "XN.46_1"

# Loose rectangle around the study area used by the coarse download query.
LOOSE_AREA = {"lon_min": -73.70, "lon_max": -71.30, "lat_min": 42.60, "lat_max": 45.10}

# Columns a database load adds and an export must not carry.
HELPER_COLUMNS = ("OBJECTID", "point", "geometry")


def located_condition(lon: str = "decimalLongitude", lat: str = "decimalLatitude"):
    """Usable coordinates: flagged as present, no geospatial issue, both values non-null."""
    return (F.col("hasCoordinate") & ~F.col("hasGeospatialIssues")
            & F.col(lon).isNotNull() & F.col(lat).isNotNull())


def unlocated_condition(spellings: Iterable[str] = REGION_SPELLINGS, state: str = "stateProvince"):
    """No coordinates, and the state written exactly as one of the accepted spellings."""
    return ~F.col("hasCoordinate") & F.coalesce(F.col(state).isin(list(spellings)), F.lit(False))


def select_located(df: DataFrame, area: dict = LOOSE_AREA,
                   lon: str = "decimalLongitude", lat: str = "decimalLatitude") -> DataFrame:
    """Rows with usable coordinates inside a loose rectangle (bounds included)."""
    return df.filter(located_condition(lon, lat)
                     & F.col(lon).between(area["lon_min"], area["lon_max"])
                     & F.col(lat).between(area["lat_min"], area["lat_max"]))


def select_admin_area(df: DataFrame, gid: str, column: str = "level1Gid") -> DataFrame:
    """Rows tagged with one administrative area code, compared exactly."""
    return df.filter(F.col(column) == gid)


def select_unlocated(df: DataFrame, spellings: Iterable[str] = REGION_SPELLINGS,
                     state: str = "stateProvince") -> DataFrame:
    return df.filter(unlocated_condition(spellings, state))


def select_missing(df: DataFrame, column: str, include_empty: bool = False) -> DataFrame:
    """Rows where ``column`` is null (or, with ``include_empty``, the empty string)."""
    c = F.col(column)
    return df.filter(c.isNull() | (c == "") if include_empty else c.isNull())


def drop_helper_columns(df: DataFrame, columns: Iterable[str] = HELPER_COLUMNS) -> DataFrame:
    """Drop database helper columns; absent ones are ignored and the order is kept."""
    return df.drop(*[c for c in columns if c in df.columns])


def preview(df: DataFrame, n: int, order: Iterable[str] = ("download", "line_no")) -> DataFrame:
    """The first ``n`` rows in input order (a top-n, not a full sort); ``n = 0`` keeps only the schema."""
    if n <= 0:
        return df.limit(0)
    return df.orderBy(*order).limit(n)
