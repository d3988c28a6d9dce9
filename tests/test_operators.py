"""Hand-worked seven-row harvest and the properties the split must keep."""

import random

import pytest
from pyspark.sql import functions as F
from occspark.operators.indexes import code_index, dataset_ids, split_summary
from occspark.operators.quality import quarantine, validate_keys
from occspark.operators.routing import id_index
from occspark.operators.sequence import number_within_key, rank_rows
from occspark.operators.spatial import clip_to_boundary
from occspark.operators.taxa import (canonicalize_names, distinct_taxa, split_by_period, taxa_only_in,
                                     taxon_turnover)

A = "aaaaaaaa-0000-4000-8000-00000000000a"
B = "bbbbbbbb-0000-4000-8000-00000000000b"
C = "cccccccc-0000-4000-8000-00000000000z"   # non-hex letter, still valid

CORE = [  # download, line_no, gbifID, datasetKey, collectionCode, lon, lat, scientificName, eventDate
    (1, 1, 1, B, "Birds, wet", 1.0, 1.0, "Aus bus", "1975-05-01"),
    (1, 2, 2, A, "Birds, wet", 2.0, 2.0, "Aus bus", "1990-01-01"),
    (1, 3, 3, A, "", 5.0, 5.0, "Aus cus", "1970"),
    (1, 4, 4, A, "x:y", 0.0, 3.0, "Aus dus", "1980"),
    (1, 5, 5, C, None, None, None, "Aus eus", "1980-01-01"),
    (1, 6, 6, "4309", "z", 11.0, 1.0, "Aus fus", None),
    (1, 7, 2, B, None, 3.0, 4.0, None, "2001"),
]
SCHEMA = ("download int, line_no long, gbifID long, datasetKey string, collectionCode string, "
          "decimalLongitude double, decimalLatitude double, scientificName string, eventDate string")


@pytest.fixture(scope="module")
def core(spark):
    return spark.createDataFrame(CORE, SCHEMA).withColumn("kingdom", F.lit("Animalia")) \
        .withColumn("institutionCode", F.lit(None).cast("string")).withColumn("taxonRank", F.lit("SPECIES"))


@pytest.fixture(scope="module")
def square(spark):
    ring = [[{"x": x, "y": y} for x, y in r] for r in
            [[(0.0, 0.0), (10.0, 0.0), (10.0, 10.0), (0.0, 10.0), (0.0, 0.0)],
             [(4.0, 4.0), (6.0, 4.0), (6.0, 6.0), (4.0, 6.0), (4.0, 4.0)]]]
    return spark.createDataFrame([(1, "square", ring)],
                                 "boundary_id int, name string, rings array<array<struct<x:double,y:double>>>")


@pytest.fixture(scope="module")
def media(spark):
    return spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (6, "d"), (99, "e")], "gbifID long, identifier string")


def test_validation(core):
    valid, rejected = validate_keys(core)
    assert valid.count() == 6 and [r["gbifID"] for r in rejected.collect()] == [6]
    assert quarantine(core).select("quote_count").first()[0] == 0


def test_clip(core, square):
    assert sorted(r["line_no"] for r in clip_to_boundary(core, square).collect()) == [1, 2, 7]


def test_id_index(core):
    got = {r["gbifID"]: (r["datasetKey"], r["n_keys"]) for r in id_index(core).collect()}
    assert got == {1: (B, 1), 2: (B, 2), 3: (A, 1), 4: (A, 1), 5: (C, 1)}


def test_dataset_ids_and_codes(core):
    ids = {r["datasetKey"]: (r["n"], r["ids"]) for r in dataset_ids(core).collect()}
    assert ids == {B: (2, [1, 2]), A: (3, [2, 3, 4]), C: (1, [5])}
    codes = {r["collectionCode"]: r["datasetKeys"] for r in code_index(core, "collectionCode").collect()}
    assert codes == {"Birds, wet": [B, A], "x:y": [A]}
    s = split_summary(core).first()
    assert (s["n_rows"], s["n_valid"], s["n_rejected"], s["n_datasets"], s["n_collections"]) == (7, 6, 1, 3, 2)


def test_periods(core):
    periods = {r["line_no"]: r["period"] for r in split_by_period(core, "1980", "Animalia").collect()}
    assert periods == {1: "before", 3: "before", 2: "after", 5: "after", 7: "after"}
    p = split_by_period(core, "1980", "Animalia")
    assert {r["scientificName"]: r["side"] for r in taxa_only_in(p).collect()} == {
        "Aus cus": "only_before", "Aus eus": "only_after"}
    t = taxon_turnover(p).first()
    assert (t["n_before"], t["n_after"], t["n_lost"], t["n_gained"]) == (2, 3, 1, 1)


def test_distinct_taxa_first_row(spark):
    rows = [(2, 1, 10, "late"), (1, 5, 10, "first"), (1, 1, None, "null group"), (1, 2, None, "later null")]
    df = spark.createDataFrame(rows, "download int, line_no long, taxonKey long, scientificName string")
    got = {r["taxonKey"]: r["scientificName"] for r in distinct_taxa(df, columns=("taxonKey", "scientificName")).collect()}
    assert got == {10: "first", None: "null group"}


def test_canonicalize_keeps_existing_author(spark):
    df = spark.createDataFrame([("Aus bus L.", "SPECIES", "Given"), ("Aus bus L.", "SPECIES", ""),
                                ("Aus bus", "SPECIES", None)],
                               "scientificName string, taxonRank string, scientificNameAuthorship string")
    got = [(r[0], r[2]) for r in canonicalize_names(df).collect()]
    assert got == [("Aus bus", "Given"), ("Aus bus", "L."), ("Aus bus", None)]
    assert canonicalize_names(df.drop("scientificNameAuthorship")).columns[-1] == "scientificNameAuthorship"


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_numbering_matches_brute_force(spark, partitions):
    rnd = random.Random(partitions)
    # one key holds most rows, as the largest dataset would
    data = [(rnd.choice(["hot"] * 8 + ["a", "b", "c"]), rnd.randint(1, 3), rnd.randint(1, 50), i)
            for i in range(600)]
    data += [data[0], data[1]]    # exact repeats
    df = spark.createDataFrame(data, "k string, d int, l long, payload long")
    got = sorted((r["k"], r["seq"], r["d"], r["l"]) for r in
                 number_within_key(df, ["k"], ["d", "l"], partitions=partitions).collect())
    expected = []
    for k in sorted({r[0] for r in data}):
        ordered = sorted((r for r in data if r[0] == k), key=lambda r: (r[1], r[2]))
        expected += [(k, i + 1, r[1], r[2]) for i, r in enumerate(ordered)]
    assert got == sorted(expected)


def test_rank_rows(spark):
    df = spark.createDataFrame([("c",), ("a",), ("b",)], "g string")
    assert sorted((r["g"], r["rank"]) for r in rank_rows(df, ["g"]).collect()) == [("a", 1), ("b", 2), ("c", 3)]


def test_merge_parts_keeps_every_row_and_aligns_by_name(spark):
    from occspark.operators.merge import merge_parts
    a = spark.createDataFrame([(1, "x"), (1, "x")], "gbifID bigint, type string")
    b = spark.createDataFrame([("y", 2), (None, 3)], "type string, gbifID bigint")
    merged = merge_parts([a, b])
    assert merged.columns == ["gbifID", "type"]
    assert sorted(merged.collect(), key=lambda r: (r[0], r[1] or "")) == [(1, "x"), (1, "x"), (2, "y"), (3, None)]
    bad = spark.createDataFrame([(1,)], "gbifID bigint")
    with pytest.raises(ValueError):
        merge_parts([a, bad])
