"""Planar point-in-polygon tests as JVM expressions.

A boundary row is a list of closed rings, longitude first; the first ring is
the outer shell and the rest are holes.  The even-odd rule over all rings
gives holes for free.  A point on any edge or vertex is not inside: the edge
test allows ``EDGE_TOLERANCE`` degrees so that coordinates written with a few
decimals and lying on a sloped edge are not flipped by binary rounding.

Edges are grouped into horizontal bands so a point only meets the edges whose
latitude span covers its own band (see :func:`band_table`).  That keeps the
per-row cost at a handful of edges for detailed boundaries.

Most points need no edges at all: a grid over the boundaries says which cells
lie wholly inside one, and which ones an edge runs through (see :func:`cell_table`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Points closer than this to an edge (in degrees, about 0.1 mm) count as on it.
EDGE_TOLERANCE = 1e-9

# Rows and columns of the grid over all boundaries.
GRID_CELLS = 256
# An edge that comes so near to a cell, as a share of its size, counts as in it: more than rounding can move a point.
CELL_MARGIN = 1e-6


def boundary_edges(boundary: DataFrame, id_col: str = "boundary_id",
                   rings_col: str = "rings") -> DataFrame:
    """One row per ring edge: (boundary_id, ring_no, x1, y1, x2, y2).

    Consecutive vertices form the edges; an unclosed ring gets its closing edge.
    """
    rings = boundary.select(F.col(id_col).alias("boundary_id"),
                            F.posexplode(rings_col).alias("ring_no", "ring"))
    segments = F.expr("""
        CASE WHEN size(ring) >= 2 THEN
          concat(
            transform(sequence(0, size(ring) - 2),
                      i -> named_struct('x1', get(ring, i).x, 'y1', get(ring, i).y,
                                        'x2', get(ring, i + 1).x, 'y2', get(ring, i + 1).y)),
            CASE WHEN get(ring, 0) = get(ring, size(ring) - 1) THEN array()
                 ELSE array(named_struct('x1', get(ring, size(ring) - 1).x,
                                         'y1', get(ring, size(ring) - 1).y,
                                         'x2', get(ring, 0).x, 'y2', get(ring, 0).y)) END)
        ELSE array() END""")
    return (rings.select("boundary_id", "ring_no", F.explode(segments).alias("e"))
            .select("boundary_id", "ring_no", "e.x1", "e.y1", "e.x2", "e.y2")
            .filter(F.col("x1").isNotNull() & F.col("y1").isNotNull()
                    & F.col("x2").isNotNull() & F.col("y2").isNotNull()))


def inside_edges_sql(edges: str, px: str, py: str) -> str:
    """SQL for 'point strictly inside' over an array of edge structs (even-odd, edges excluded)."""
    tol = repr(EDGE_TOLERANCE)
    return f"""aggregate({edges}, named_struct('n', 0, 'on', false),
      (acc, e) -> named_struct(
        'n', acc.n + CASE WHEN (e.y1 > {py}) <> (e.y2 > {py}) THEN
                        CASE WHEN {px} < e.x1 + ({py} - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1)
                             THEN 1 ELSE 0 END
                      ELSE 0 END,
        'on', acc.on OR (
            {px} BETWEEN least(e.x1, e.x2) - {tol} AND greatest(e.x1, e.x2) + {tol}
            AND {py} BETWEEN least(e.y1, e.y2) - {tol} AND greatest(e.y1, e.y2) + {tol}
            AND abs((e.x2 - e.x1) * ({py} - e.y1) - (e.y2 - e.y1) * ({px} - e.x1))
                <= {tol} * (abs(e.x2 - e.x1) + abs(e.y2 - e.y1)))),
      acc -> NOT acc.on AND acc.n % 2 = 1)"""


def band_layout(edges: DataFrame, max_bands: int = 4096) -> dict:
    """Extent of the edges and the band height used to bucket them (one small aggregate)."""
    row = edges.agg(F.min(F.least("x1", "x2")).alias("xmin"), F.max(F.greatest("x1", "x2")).alias("xmax"),
                    F.min(F.least("y1", "y2")).alias("ymin"), F.max(F.greatest("y1", "y2")).alias("ymax"),
                    F.count(F.lit(1)).alias("n")).first()
    if row is None or row["n"] == 0:
        return {"n_edges": 0}
    n_bands = max(1, min(max_bands, int(row["n"])))
    height = (row["ymax"] - row["ymin"]) / n_bands or 1.0
    cells = {"cell_width": (row["xmax"] - row["xmin"]) / GRID_CELLS or 1.0, "cell_height": (row["ymax"] - row["ymin"]) / GRID_CELLS or 1.0}
    return {"n_edges": int(row["n"]), "xmin": row["xmin"], "xmax": row["xmax"],
            "ymin": row["ymin"], "ymax": row["ymax"], "n_bands": n_bands, "height": height} | cells


def band_of(y: Column, layout: dict) -> Column:
    """Band number of a latitude, null outside the boundary's latitude span."""
    band = F.floor((y - F.lit(layout["ymin"])) / F.lit(layout["height"])).cast("int")
    band = F.least(band, F.lit(layout["n_bands"] - 1))
    return F.when(y.between(F.lit(layout["ymin"]), F.lit(layout["ymax"])), band)


def band_table(edges: DataFrame, layout: dict) -> DataFrame:
    """One row per band: ``polys`` = [(boundary_id, edges crossing the band)].

    An edge is listed in every band its latitude span touches, so any edge a
    horizontal ray from a point can cross, and any edge the point can lie on,
    is in the point's band.
    """
    lo = band_of(F.least("y1", "y2"), layout)
    hi = band_of(F.greatest("y1", "y2"), layout)
    per_band = (edges.withColumn("band", F.explode(F.sequence(lo, hi)))
                .groupBy("band", "boundary_id")
                .agg(F.collect_list(F.struct("x1", "y1", "x2", "y2")).alias("edges")))
    return per_band.groupBy("band").agg(
        F.collect_list(F.struct("boundary_id", "edges")).alias("polys"))


def _cell_number(value: Column, least: float, size: float) -> Column:
    """Row or column of the grid; values beyond it belong to the outermost ones."""
    return F.greatest(F.lit(0), F.least(F.lit(GRID_CELLS - 1), F.floor((value - F.lit(least)) / F.lit(size)).cast("int")))


def cell_of(x: Column, y: Column, layout: dict) -> Column:
    """Grid cell of a point, null outside the extent of the boundaries."""
    within = x.between(F.lit(layout["xmin"]), F.lit(layout["xmax"])) & y.between(F.lit(layout["ymin"]), F.lit(layout["ymax"]))
    return F.when(within, _cell_number(y, layout["ymin"], layout["cell_height"]) * GRID_CELLS + _cell_number(x, layout["xmin"], layout["cell_width"]))


def _border_cells(edges: DataFrame, layout: dict) -> DataFrame:
    """(boundary_id, row, columns): cells that an edge runs through or comes near, as sorted columns of each grid row."""
    width, height = layout["cell_width"], layout["cell_height"]
    dx, dy = CELL_MARGIN * width + EDGE_TOLERANCE, CELL_MARGIN * height + EDGE_TOLERANCE
    low, high = F.least("y1", "y2"), F.greatest("y1", "y2")
    rows = edges.withColumn("row", F.explode(F.sequence(
        _cell_number(low - dy, layout["ymin"], height), _cell_number(high + dy, layout["ymin"], height))))
    # The part of the edge within the row, at its lower and its upper end.
    bottom = F.least(high, F.greatest(low, F.lit(layout["ymin"]) + F.col("row") * height - dy))
    top = F.greatest(low, F.least(high, F.lit(layout["ymin"]) + (F.col("row") + 1) * height + dy))

    def at(y: Column) -> Column:
        return F.col("x1") + (y - F.col("y1")) * (F.col("x2") - F.col("x1")) / (F.col("y2") - F.col("y1"))

    level = F.col("y1") == F.col("y2")
    left = F.when(level, F.least("x1", "x2")).otherwise(F.least(at(bottom), at(top)))
    right = F.when(level, F.greatest("x1", "x2")).otherwise(F.greatest(at(bottom), at(top)))
    columns = F.sequence(_cell_number(left - dx, layout["xmin"], width), _cell_number(right + dx, layout["xmin"], width))
    return (rows.select("boundary_id", "row", F.explode(columns).alias("column"))
            .groupBy("boundary_id", "row").agg(F.sort_array(F.collect_set("column")).alias("columns")))


def cell_table(edges: DataFrame, bands: DataFrame, layout: dict) -> DataFrame:
    """One row per grid cell that a boundary touches: ``inside`` and ``border``, lists of boundary ids.

    No edge runs through the cells between two border cells of a row, so they are all inside or
    all outside, and the centre of the first one tells which.
    """
    border = _border_cells(edges, layout)
    gaps = (border.withColumn("gap", F.explode(F.expr("""
                filter(transform(columns, (c, i) -> named_struct('first', c + 1, 'last', coalesce(get(columns, i + 1), c + 1) - 1)),
                       g -> g.last >= g.first)""")))
            .withColumn("_x", F.lit(layout["xmin"]) + (F.col("gap.first") + 0.5) * layout["cell_width"])
            .withColumn("_y", F.lit(layout["ymin"]) + (F.col("row") + 0.5) * layout["cell_height"]))
    tested = (gaps.withColumn("band", band_of(F.col("_y"), layout)).join(bands, "band")
              .where(F.expr(f"exists(polys, p -> p.boundary_id = boundary_id AND {inside_edges_sql('p.edges', '_x', '_y')})")))
    cells = (tested.select("boundary_id", "row", F.explode(F.sequence("gap.first", "gap.last")).alias("column"), F.lit(True).alias("whole"))
             .unionByName(border.select("boundary_id", "row", F.explode("columns").alias("column"), F.lit(False).alias("whole"))))
    whole, part = F.when(F.col("whole"), F.col("boundary_id")), F.when(~F.col("whole"), F.col("boundary_id"))
    return (cells.groupBy((F.col("row") * GRID_CELLS + F.col("column")).alias("cell"))
            .agg(F.collect_list(whole).alias("inside"), F.collect_list(part).alias("border")))


def read_degrees(text: Column, letters: str, most: int) -> Column:
    """Degrees from text: decimal, or degrees and minutes, also with seconds; null if it is not such a position.

    ``letters`` are those of the positive and the negative direction, which may stand at the end
    in place of a leading minus.  Only the last number may have decimals, after a point or a comma.
    """
    last = r"(\d+(?:[.,]\d+)?)"
    forms = [rf"{last}", rf"(\d+) *\u00b0 *{last} *'", rf"(\d+) *\u00b0 *(\d+) *' *{last} *\""]
    value = None
    for form in forms:
        whole = rf"(?i)\A *(?:- *{form}|{form} *[{letters}]?) *\z"
        count = form.count("(") - form.count("(?:")
        # The numbers stand in the groups of either alternative; the other ones are empty.
        parts = [F.replace(F.concat(F.regexp_extract(text, whole, i + 1), F.regexp_extract(text, whole, count + i + 1)), F.lit(","), F.lit(".")).try_cast("double")
                 for i in range(count)]
        degrees = sum((p / 60**i for i, p in enumerate(parts[1:], 1)), parts[0])
        small = F.lit(True)
        for p in parts[1:]:
            small = small & (p < 60)
        found = F.when(text.rlike(whole) & small, degrees)
        value = found if value is None else F.coalesce(value, found)
    negative = text.rlike(rf"(?i)\A *-|{letters[1]} *\z")
    return F.when(value <= most, F.when(negative, -value).otherwise(value))
