"""Spatial joins between occurrence points and region boundaries.

The boundary is turned into two small tables (see :mod:`occspark.functions.spatial`).
Points are first equi-joined to the grid cell they lie in, which settles all but
those near an edge; only these meet the edges of their latitude band.  When the
tables are small enough (checked, not assumed) they are broadcast, so the
occurrence side is never shuffled; larger ones fall back to a shuffled join,
where AQE splits hot cells and bands.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from occspark.functions.spatial import (band_layout, band_of, band_table,
                                        boundary_edges, cell_of, cell_table, inside_edges_sql)
from occspark.sinks.stage import stored

# Largest tables, counted in edges of bands and in cells, that are broadcast to every task.
BROADCAST_EDGE_ENTRIES = 2_000_000


@dataclass
class PreparedBoundary:
    layout: dict
    bands: DataFrame          # (band, polys)
    cells: DataFrame          # (cell, inside, border)
    broadcast: bool

    def bbox_filter(self, x: Column, y: Column) -> Column:
        """Literal bounding-box test that Parquet can use to skip row groups."""
        if self.layout.get("n_edges", 0) == 0:
            return F.lit(False)
        lay = self.layout
        return (x.isNotNull() & y.isNotNull()
                & x.between(F.lit(lay["xmin"]), F.lit(lay["xmax"]))
                & y.between(F.lit(lay["ymin"]), F.lit(lay["ymax"])))


def prepare_boundary(boundary: DataFrame, max_bands: int = 4096,
                     broadcast_limit: int = BROADCAST_EDGE_ENTRIES) -> PreparedBoundary:
    edges = boundary_edges(boundary)
    layout = band_layout(edges, max_bands)
    if layout["n_edges"] == 0:
        empty = boundary.sparkSession.createDataFrame(
            [], "band int, polys array<struct<boundary_id:int, edges:array<struct<x1:double,y1:double,x2:double,y2:double>>>>")
        return PreparedBoundary(layout, empty, empty, True)
    bands = stored(band_table(edges, layout), "boundary-bands")
    cells = stored(cell_table(edges, bands, layout), "boundary-cells")
    entries = bands.select(F.sum(F.aggregate("polys", F.lit(0), lambda a, p: a + F.size(p["edges"]))).alias("n")).first()["n"] or 0
    use_broadcast = entries + cells.count() <= broadcast_limit
    if use_broadcast:
        bands, cells = F.broadcast(bands), F.broadcast(cells)
    return PreparedBoundary(layout, bands, cells, use_broadcast)


def locate(df: DataFrame, boundary: DataFrame | PreparedBoundary,
           x: str = "decimalLongitude", y: str = "decimalLatitude",
           out: str = "boundary_ids", keep_all: bool = True) -> DataFrame:
    """Add ``out``: sorted ids of the boundary rows that strictly contain the row's point.

    ``keep_all`` keeps rows outside every boundary (with an empty list); without
    it only candidate rows inside the bounding box are kept and tested.
    """
    prep = boundary if isinstance(boundary, PreparedBoundary) else prepare_boundary(boundary)
    xc, yc = F.col(x), F.col(y)
    pts = df if keep_all else df.filter(prep.bbox_filter(xc, yc))
    if prep.layout.get("n_edges", 0) == 0:
        return pts.withColumn(out, F.array().cast("array<int>"))
    how = "left" if keep_all else "inner"
    cells = prep.cells.select(F.col("cell").alias("_cell"), F.col("inside").alias("_inside"), F.col("border").alias("_border"))
    pts = pts.withColumn("_cell", cell_of(xc, yc, prep.layout)).join(cells, on="_cell", how=how)
    # Rows without a band, because no edge is near, find no edges.
    pts = pts.withColumn("_band", F.when(F.size("_border") > 0, band_of(yc, prep.layout)))
    bands = prep.bands.select(F.col("band").alias("_band"), F.col("polys").alias("_polys"))
    joined = pts.join(bands, on="_band", how="left")
    test = inside_edges_sql("p.edges", f"`{x}`", f"`{y}`")
    near = F.expr(f"transform(filter(coalesce(_polys, array()), p -> array_contains(_border, p.boundary_id) AND {test}), p -> p.boundary_id)")
    ids = F.array_sort(F.concat(F.coalesce("_inside", F.array()), near))
    return joined.withColumn(out, ids).drop("_band", "_polys", "_cell", "_inside", "_border")


def clip_to_boundary(df: DataFrame, boundary: DataFrame | PreparedBoundary, how: str = "inner",
                     x: str = "decimalLongitude", y: str = "decimalLatitude") -> DataFrame:
    """Rows whose point lies strictly inside a boundary row.

    ``how='inner'`` pairs a row with every boundary row containing it (adds
    ``boundary_id``); ``how='semi'`` keeps each such row once.
    """
    located = locate(df, boundary, x, y, out="_ids", keep_all=False)
    if how == "semi":
        return located.filter(F.size("_ids") > 0).drop("_ids")
    if how == "inner":
        return located.select("*", F.explode("_ids").alias("boundary_id")).drop("_ids")
    raise ValueError(f"unknown clip mode {how!r}")


def flag_within(df: DataFrame, boundary: DataFrame | PreparedBoundary, out: str = "inside",
                x: str = "decimalLongitude", y: str = "decimalLatitude") -> DataFrame:
    """Every row, labelled ``inside`` when some boundary row strictly contains its point."""
    located = locate(df, boundary, x, y, out="_ids", keep_all=True)
    return located.withColumn(out, F.size("_ids") > 0).drop("_ids")
