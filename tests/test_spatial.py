"""Point in polygon: the square (0,0)-(10,10) with the hole (4,4)-(6,6), plus an overlapping strip."""

import math
import random
from itertools import product

from occspark.functions.spatial import GRID_CELLS
from occspark.operators.spatial import clip_to_boundary, flag_within, locate, prepare_boundary

SQUARE = [[(0, 0), (10, 0), (10, 10), (0, 10), (0, 0)], [(4, 4), (6, 4), (6, 6), (4, 6), (4, 4)]]
STRIP = [[(8, -1), (12, -1), (12, 11), (8, 11), (8, -1)]]
SCHEMA = "boundary_id int, name string, rings array<array<struct<x:double,y:double>>>"


def boundary(spark, shapes):
    rows = [(i + 1, f"b{i + 1}", [[{"x": float(x), "y": float(y)} for x, y in ring] for ring in s])
            for i, s in enumerate(shapes)]
    return spark.createDataFrame(rows, SCHEMA)


def points(spark, pts):
    def f(v):
        return None if v is None else float(v)
    return spark.createDataFrame([(i, f(x), f(y)) for i, (x, y) in enumerate(pts)],
                                 "id long, decimalLongitude double, decimalLatitude double")


def brute_inside(x, y, shape):
    """Even-odd with exact edge exclusion, for the axis-parallel shapes used here."""
    if x is None or y is None:
        return False
    crossings = 0
    for ring in shape:
        for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
            if min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2) \
                    and (x2 - x1) * (y - y1) == (y2 - y1) * (x - x1):
                return False
            if (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1):
                crossings += 1
    return crossings % 2 == 1


def test_hand_cases(spark):
    pts = [(1, 1), (2, 2), (5, 5), (0, 3), (None, None), (11, 1), (3, 4), (4, 5), (4, 4), (9, 5), (10, 5)]
    b = boundary(spark, [SQUARE, STRIP])
    got = {r["id"]: r["boundary_ids"] for r in locate(points(spark, pts), b).collect()}
    assert got[0] == [1] and got[1] == [1]
    assert got[2] == []           # in the hole
    assert got[3] == []           # on the outer edge
    assert got[4] == []           # no coordinates
    assert got[5] == [2]          # only in the strip
    assert got[6] == [1]          # level with a hole edge, outside the hole
    assert got[7] == [] and got[8] == []   # on a hole edge and a hole vertex
    assert got[9] == [1, 2]       # in both overlapping rows
    assert got[10] == [2]         # on the square's edge, inside the strip


def test_grid_against_brute_force(spark):
    grid = [(x / 2, y / 2) for x, y in product(range(-2, 26), range(-4, 24))]
    b = boundary(spark, [SQUARE, STRIP])
    flags = {r["id"]: r["inside"] for r in flag_within(points(spark, grid), b).collect()}
    for i, (x, y) in enumerate(grid):
        assert flags[i] == (brute_inside(x, y, SQUARE) or brute_inside(x, y, STRIP)), (x, y)
    pairs = sorted((r["id"], r["boundary_id"]) for r in clip_to_boundary(points(spark, grid), b).collect())
    expected = sorted([(i, 1) for i, p in enumerate(grid) if brute_inside(*p, SQUARE)]
                      + [(i, 2) for i, p in enumerate(grid) if brute_inside(*p, STRIP)])
    assert pairs == expected
    semi = clip_to_boundary(points(spark, grid), b, how="semi").count()
    assert semi == sum(flags.values())


def test_point_on_sloped_edge(spark):
    # a point written with five decimals exactly on the edge (-72.25,43.55)-(-71.9,43.9)
    tri = [[(-72.25, 43.55), (-71.9, 43.9), (-72.6, 43.9), (-72.25, 43.55)]]
    b = boundary(spark, [tri])
    got = flag_within(points(spark, [(-72.20861, 43.59139), (-72.3, 43.8)]), b).orderBy("id").collect()
    assert [r["inside"] for r in got] == [False, True]


def test_unclosed_ring_and_empty_boundary(spark):
    b = boundary(spark, [[[(0, 0), (10, 0), (10, 10), (0, 10)]]])
    assert [r["inside"] for r in flag_within(points(spark, [(5, 5)]), b).collect()] == [True]
    empty = spark.createDataFrame([], SCHEMA)
    assert [r["inside"] for r in flag_within(points(spark, [(5, 5)]), empty).collect()] == [False]


def ragged(x, y, radius, vertices, seed):
    """A closed ring of many short and long edges around a centre."""
    random.seed(seed)
    ring = [(x + radius * random.uniform(0.5, 1) * math.cos(2 * math.pi * k / vertices),
             y + radius * random.uniform(0.5, 1) * math.sin(2 * math.pi * k / vertices)) for k in range(vertices)]
    return [*ring, ring[0]]


def test_ragged_shapes_with_holes_match_testing_every_edge(spark):
    shapes = [[ragged(0, 0, 10, 300, 1), ragged(0, 0, 3, 40, 2)], [ragged(4, 2, 8, 17, 3)], [ragged(-20, 9, 0.01, 5, 4)]]
    pts = [(random.uniform(-11, 13), random.uniform(-11, 11)) for _ in range(6000)] + [(random.gauss(-20, 0.01), random.gauss(9, 0.01)) for _ in range(200)]
    b = boundary(spark, shapes)
    got = {r["id"]: r["boundary_ids"] for r in locate(points(spark, pts), b).collect()}
    assert got == {i: [k for k, shape in enumerate(shapes, 1) if brute_inside(x, y, shape)] for i, (x, y) in enumerate(pts)}
    shuffled = locate(points(spark, pts), prepare_boundary(b, broadcast_limit=0))
    assert {r["id"]: r["boundary_ids"] for r in shuffled.collect()} == got


def test_only_points_near_an_edge_meet_edges(spark):
    prepared = prepare_boundary(boundary(spark, [SQUARE]))
    cells = {r["cell"]: r for r in prepared.cells.collect()}
    border = sum(bool(r["border"]) for r in cells.values())
    assert border <= 4 * (GRID_CELLS + GRID_CELLS)            # the outline of the square and of its hole, one or two cells wide
    assert all(bool(r["inside"]) != bool(r["border"]) for r in cells.values())
    hole = GRID_CELLS // 2 * GRID_CELLS + GRID_CELLS // 2
    assert hole not in cells and cells[hole // 4 + 40]["inside"] == [1]
    assert len(cells) - border > 0.7 * GRID_CELLS**2
    # Without the edges of any band, only points near an edge are lost.
    prepared.bands = prepared.bands.where("false")
    pts = [(x + 0.5, y + 0.5) for x, y in product(range(10), range(10))]
    assert clip_to_boundary(points(spark, pts), prepared).count() == 96
