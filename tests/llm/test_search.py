"""URL rules and nearest neighbours against plain loops."""

import numpy as np

from occspark.llm import neighbours, urls

RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("a.net/", "block"), ("org", "block")]
URLS = [None, "", "://", "x://", "http://COM", "http://com/", "http://a..com//x", "http://Example.com?q=/en/", "http://www.example.com/en/x#y",
        "http://notexample.com/en/", "http://net/es/", "http://x.net/es", "http://x.net/es/", "http://a.net/es/", "http://b.a.net/", "http://\u00c9X.org",
        "a://b://com/en/", "http://com./", "http://u@example.com:80/en/", "http://aorg/", "http://example.com/en/" + "x" * 50_000]


def judge(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        cut = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:cut])
        rest = rest[cut:]
        path = rest[:min([rest.find(c) for c in "?#" if c in rest] or [len(rest)])]
    fits = []
    for rule, verdict in RULES:
        own, slash, end = rule.partition("/")
        if (host == own or host.endswith("." + own)) and path.startswith(slash + end):
            fits.append((len(rule), rule, verdict))
    best = max(fits, default=(0, None, "allow"))
    return host, path, best[1], best[2]


def test_rules_match_a_plain_loop(spark):
    table = spark.createDataFrame([(i // 2, u, "old", "old") for i, u in enumerate(URLS * 3)], "page_id long, url string, host string, rule string")
    rules = urls.rule_table(spark, RULES)
    for sweeps in (None, 1):
        found = urls.judge_urls(table, rules, sweeps=sweeps).collect()
        assert len(found) == 3 * len(URLS)
        assert all((r["host"], r["path"], r["rule"], r["verdict"]) == judge(r["url"]) for r in found)
    assert urls.judge_urls(table.limit(0), rules).count() == 0
    assert {r["rule"] for r in urls.judge_urls(table, rules.limit(0), default="block").select("rule", "verdict").collect()} == {None}


def cosines(rows, query):
    return {i: float(np.dot(v, query) / np.sqrt(np.dot(v, v) * np.dot(query, query))) for i, v in rows}


def test_nearest_neighbours_have_high_recall_and_exact_scores(spark):
    random = np.random.default_rng(0)
    rows = [(i, random.standard_normal(24)) for i in range(3000)] + [(5000 + i, np.ones(24) + 0.05 * random.standard_normal(24)) for i in range(600)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in rows], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, table.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect()
    hits = total = 0
    for query, vector in rows:
        if query % 50 == 0:
            every = cosines(rows, vector)
            best = sorted((-s, i) for i, s in every.items() if i != query)[:5]
            own = [r for r in found if r["query_id"] == query]
            assert [r["rank"] for r in own] == [1, 2, 3, 4, 5]
            assert all(abs(every[r["vec_id"]] - r["score"]) < 1e-12 for r in own)
            hits, total = hits + len({i for _, i in best} & {r["vec_id"] for r in own}), total + 5
    assert hits / total > 0.95


def test_equal_unusable_and_few_vectors(spark):
    same, nan = [1.0, 2.0], float("nan")
    rows = [(i, same) for i in range(400, 0, -1)] + [(0, same), (1000, None), (1001, [0.0, 0.0]), (1002, [nan, 1.0]), (1003, [float("inf"), 1.0]),
                                                    (1004, [None, 1.0]), (1005, []), (None, same), (2000, [1.0, 0.0, 0.0]), (2001, [0.0, 1.0, 0.0])]
    table = spark.createDataFrame([(*r, "old") for r in rows], "vec_id long, embedding array<float>, score string")
    found = neighbours.nearest_neighbours(table, table.where("vec_id in (0, 7) or vec_id >= 1000")).orderBy("query_id", "rank").collect()
    assert [r["vec_id"] for r in found if r["query_id"] == 0] == [1, 2, 3, 4, 5]
    assert [r["vec_id"] for r in found if r["query_id"] == 7] == [0, 1, 2, 3, 4]
    assert [(r["query_id"], r["vec_id"], r["score"]) for r in found if r["query_id"] >= 1000] == [(2000, 2001, 0.0), (2001, 2000, 0.0)]
    assert neighbours.nearest_neighbours(table.limit(0), table).count() == 0
