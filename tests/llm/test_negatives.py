"""Hard negatives against a plain loop over all pairs, and exact scores from residues."""

import math

import numpy as np
import pytest

from occspark.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute(rows, anchors):
    usable = [(i, [math.floor(256 * x) for x in v], g) for i, v, g in rows
              if i is not None and g is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    found = set()
    for a, v, g in [r for r in usable if r[0] in anchors]:
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, h) for i, w, h in usable if len(w) == len(v))
        for p, positive, _ in [s for s in scored if s[2] == g and s[1] != a][:5]:
            fit = [s for s in scored if s[2] != g and -80 * p <= -100 * s[0] <= -100 * p][:5]
            found |= {(a, positive, k, i, -p, -s) for k, (s, i, _) in enumerate(fit, 1)}
    return found


@pytest.fixture(scope="module")
def rows():
    random = np.random.default_rng(5)
    centre = random.normal(size=(4, 12))
    vectors = [(i, (centre[i % 4] + random.normal(size=12) * 0.6).astype(np.float32).tolist(), int(i % 4 if i % 3 else random.integers(4))) for i in range(400)]
    copies = [(400 + i, vectors[0][1], i % 4) for i in range(60)]
    odd = [(500, None, 1), (501, [], 1), (502, [None] * 12, 1), (503, [float("nan")] * 12, 2), (504, [float("inf")] * 12, 2), (505, [0.0] * 12, 2),
           (506, [1.0, 2.0], 1), (507, [1.5, 2.0], 1), (508, [1.0, 1.9], 2), (None, [1.0] * 12, 1), (509, [1.0] * 12, None), (510, [3000.5] * 12, 1), (511, [2999.5] * 12, 1), (512, [2999.0] * 12, 3)]
    return vectors + copies + odd


@pytest.mark.parametrize("tile", [8192, 50])
def test_matches_all_pairs(spark, rows, monkeypatch, tile):
    for name in ("TILE_ANCHORS", "TILE_ROWS", "HELD_SCORES"):
        monkeypatch.setattr(negatives, name, tile if name != "HELD_SCORES" else 4_000_000 // tile)
    table = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'old' as key", "'old' as size", "'old' as parts")
    asked = {i for i, _, _ in rows if i is not None and (i % 10 == 0 or i > 500)}
    found = negatives.hard_negatives(table, table.where("vec_id % 10 = 0 or vec_id > 500")).collect()
    assert len(found) == len({tuple(r) for r in found})
    assert {tuple(r) for r in found} == brute(rows, asked)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert negatives.hard_negatives(none, none).collect() == []


@pytest.mark.parametrize("largest", [3, 900, 10_000_000])
def test_residues_give_exact_scores(largest):
    random = np.random.default_rng(0)
    a, b = (random.integers(-largest, largest + 1, (n, 600)).astype(float) for n in (7, 9))
    primes = negatives.primes_for(600 * largest**2)
    scores = negatives.exact_scores(negatives.residues(a, primes), negatives.residues(b, primes), primes)
    assert scores.tolist() == [[sum(int(x) * int(y) for x, y in zip(u, v)) for v in b] for u in a]
