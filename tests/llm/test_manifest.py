"""The manifest against a tree built in plain Python."""

from hashlib import sha256

import pytest

from occspark.llm.manifest import manifest

SCHEMA = "doc_id long, text string, lang string, n_chars long, found long"


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def built(nodes, fanout):
    """The root and, for each node, its siblings on the way up as (before, after)."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    runs = [nodes[i:i + fanout] for i in range(0, len(nodes), fanout)]
    root, upper = built([h(*r) for r in runs], fanout)
    return root, [[("".join(r[:k]), "".join(r[k + 1:])), *upper[i]] for i, r in enumerate(runs) for k in range(len(r))]


def brute(rows, fanout):
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    groups = [sorted((r for r in rows if r[2] == g), key=lambda r: (r[0] is not None, r[0] or 0, leaf(*r[:4]))) for g in langs]
    trees = [built([leaf(*r[:4]) for r in g], fanout) for g in groups]
    root, above = built([t[0] for t in trees], fanout)
    for group, (subroot, paths), rest in zip(groups, trees, above):
        for row, path in zip(group, paths):
            path, node = path + rest, leaf(*row[:3], row[4])
            for before, after in path:
                node = h(before, node, after)
            yield (row[0], leaf(*row[:4]), subroot, root, h(*(a + b for a, b in path)), node, node == root)


@pytest.mark.parametrize("fanout", [2, 3])
def test_matches_a_plain_tree(spark, fanout):
    rows = [(i, f"text é {i}", ["en", "en", "en", "de", None][i % 5], i, i + (i % 7 == 0)) for i in range(61)]
    rows += [(100, "one", "é", 3, 3), (None, None, "en", None, None), (7, "again", "en", 1, 1), (7, "again", "en", 1, 1), (101, "", "", 0, 1), (102, None, "z", 1, None)]
    table = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'old' as tree", "'old' as place", "'old' as node", "'old' as path", "'old' as _group")
    found = manifest(table, ["doc_id", "text", "lang", "n_chars"], "doc_id", "lang", {"n_chars": "found"}, fanout).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(brute(rows, fanout), key=repr)


def test_few_rows(spark):
    for n in (0, 1):
        table = spark.createDataFrame([(1, "a", "en", 1, 2)][:n], SCHEMA)
        found = manifest(table, ["doc_id", "text", "lang", "n_chars"], "doc_id", "lang", {"n_chars": "found"}).collect()
        assert list(map(tuple, found)) == (list(brute([(1, "a", "en", 1, 2)], 2)) if n else [])
