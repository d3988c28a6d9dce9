import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
#: Columns that operators add themselves; a table may already have them.
CLASHING = ["score", "predicted", "severity", "toxic", "items", "lines_removed", "sequence_id", "offset", "host", "rank", "print", "row",
            "gone", "whole", "first", "last", "length", "label", "shard"]


def prose(seed: int, words: int) -> str:
    """Invented words for tests."""
    random.seed(seed)
    return " ".join("".join(random.choices("abdeilmnorstu", k=random.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="session")
def documents(spark):
    def make(texts, first=1):
        return spark.createDataFrame([(i, t, "en", "s", None if t is None else len(t)) for i, t in enumerate(texts, first)], SCHEMA)
    return make


@pytest.fixture(scope="session")
def odd_documents(spark, documents):
    """Null, empty, blank, very long and repeated texts, a repeated row, a null id, and columns of clashing names."""
    long = prose(1, 40_000)
    table = documents([None, "", " \t\n ", "é", "\U0001F600 <|endoftext|>", long, long, "a\n\n" * 500, "word " * 3000, "x" * 5000, prose(2, 50)])
    table = table.unionByName(table.where("doc_id = 11")).unionByName(spark.createDataFrame([(None, "no id", None, None, None)], SCHEMA))
    return table.selectExpr("*", *(f"'old' as {c}" for c in CLASHING))


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
