"""Column expressions on small rows built here, odd values included."""

import zlib

import pytest
from pyspark.sql import functions as F

from occspark.functions.keys import is_valid_key, uid_number
from occspark.functions.names import canonical_parts


def test_dataset_key_rule(spark):
    cases = [
        ("00000000-0000-4000-8000-000000000001", True),
        ("ABCDEFGH-0000-4000-8000-00000000000Z", True),    # upper case and non-hex letters are kept valid
        ("0000000g-0000-4000-8000-000000000001", True),
        ("4309", False), ("", False), (None, False),
        ("00000000-0000-4000-8000-000000000001 ", False),  # trailing space
        (" 00000000-0000-4000-8000-000000000001", False),
        ("00000000-0000-4000-8000-000000000001\n", False),  # Java's $ would accept this one
        ("00000000-0000-4000-8000-00000000000", False),     # truncated
        ("00000000-0000-4000-8000-0000000000é1", False),    # non-ASCII letter
    ]
    df = spark.createDataFrame(cases, "k string, expected boolean")
    got = df.select("expected", is_valid_key("k").alias("ok")).collect()
    assert all(r["ok"] == r["expected"] for r in got)


def test_uid_number(spark):
    df = spark.createDataFrame([("dr12",), ("dp3",), ("x",), (None,)], "uid string")
    assert [r[0] for r in df.select(uid_number("uid")).collect()] == [12, 3, None, None]


NAME_CASES = [
    ("Aus bus (Smith, 1771)", "SPECIES", "Aus bus", "(Smith, 1771)"),
    ("Aus bus de Vries, 1900", "SPECIES", "Aus bus", "de Vries, 1900"),
    ("Aus bus var. cus L.", "VARIETY", "Aus bus var. cus", "L."),
    ("Aus bus subsp. cus", "SUBSPECIES", "Aus bus subsp. cus", None),
    ("Aus Müller, 1802", "GENUS", "Aus", "Müller, 1802"),
    ("Aidae", "FAMILY", "Aidae", None),
    ("BOLD:AAA0001", "UNRANKED", "BOLD:AAA0001", None),
    ("Aus bus ", "SPECIES", "Aus bus ", None),          # a space and nothing after it does not fit
    ("aus bus L.", "SPECIES", "aus bus L.", None),      # no capital: passes unchanged
    ("Aus Bus L.", "SPECIES", "Aus Bus L.", None),
    (None, "SPECIES", None, None),
    ("Aus bus f. cus Mill.", "FORM", "Aus bus f. cus", "Mill."),
]


@pytest.mark.parametrize("name,rank,canonical,author", NAME_CASES)
def test_canonical_names(spark, name, rank, canonical, author):
    df = spark.createDataFrame([(name, rank)], "n string, r string")
    c, a = canonical_parts(F.col("n"), F.col("r"))
    row = df.select(c.alias("c"), a.alias("a")).first()
    assert (row["c"], row["a"]) == (canonical, author)


def test_positions_in_the_publishers_own_writing(spark):
    from occspark.functions.spatial import read_degrees
    # Made-up spellings of latitudes; None where the text is not a position.
    cases = {"44.5": 44.5, " 44,5 ": 44.5, "-44.5": -44.5, "44.5 s": -44.5, "44.5N": 44.5, "-44.5S": None, "44\u00b012.50'N": 44 + 12.5 / 60,
             "44\u00b0 12' 36,0\" S": -(44 + 12 / 60 + 36 / 3600), "-44\u00b012'": -44.2, "44\u00b060'N": None, "44.5\u00b012'N": None, "44\u00b0": None,
             "91": None, "90": 90.0, "44.5E": None, "": None, "unknown": None, None: None, "4 4": None, "44.": None, "44\u00b012.5'30\"N": None}
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(cases)], "i int, t string")
    found = [r["v"] for r in rows.select("i", read_degrees(F.col("t"), "NS", 90).alias("v")).orderBy("i").collect()]
    for text, value, expected in zip(cases, found, cases.values()):
        assert (value is None) == (expected is None) and (value is None or abs(value - expected) < 1e-9), text
