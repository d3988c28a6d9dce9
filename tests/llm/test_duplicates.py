"""Near-duplicates, repeated lines and passages, and benchmark items, against brute force on small tables."""

import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from occspark.llm import decontamination, lines, passages, simhash
from occspark.llm.components import connected
from occspark.llm.suffixes import common_prefixes, suffix_array

from .conftest import prose


def edited(text, place, word="zzz"):
    words = text.split(" ")
    words[place] = word
    return " ".join(words)


@pytest.fixture(scope="module")
def related(documents):
    base = [prose(i, 300) for i in range(12)]
    texts = base + [edited(base[0], k) for k in range(5, 200, 13)] + [base[1]] * 6 + [base[2] + " " + base[3][:900], None, "", "One", "one"]
    return documents(texts)


def brute_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups_match_brute_force(related):
    rows = related.select("doc_id", "text").collect()
    prints = {r["doc_id"]: brute_fingerprint(r["text"]) for r in rows}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2:
                    group[a] = group[b] = min(group[a], group[b])
    found = {(r["doc_id"], r["fingerprint"], r["component_id"]) for r in simhash.near_duplicates(related).collect()}
    assert found == {(i, f"{prints[i]:016x}", group[i]) for i in prints}


def test_more_bits_take_more_segments(spark):
    random = np.random.default_rng(3)
    base = random.integers(-2**63, 2**63 - 1, 40)
    values = [int(b) for b in base] + [int(np.int64(b) ^ np.int64(0b1011 << (5 * i % 58))) for i, b in enumerate(base)]
    links = simhash.near_links(spark.createDataFrame([(v,) for v in values], "print long"), max_bits=3)
    groups = connected(links).groupBy("component").count().collect()
    assert len(groups) == 40


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(1, i) for i in range(2, 60)] + [(70, 70)]
    found = {r["node"]: r["component"] for r in connected(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(101, 161)} | {i: 1 for i in range(2, 60)}


def test_suffix_array_and_prefixes_match_sorting():
    random = np.random.default_rng(0)
    for letters in (1, 2, 4):
        text = random.integers(97, 97 + letters, 300).astype(np.uint8)
        text = np.concatenate([text, text[:150], text])
        raw, order = text.tobytes(), suffix_array(text)
        assert order.tolist() == sorted(range(len(raw)), key=lambda i: raw[i:])
        shared = common_prefixes(text, order, 100)
        for place in range(1, len(raw)):
            a, b = raw[order[place - 1]:], raw[order[place]:]
            same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
            assert shared[place] == min(same, 100)


@pytest.mark.parametrize("shard_bytes", [700_000, 2_000])
def test_repeated_passages_match_brute_force(related, monkeypatch, shard_bytes):
    monkeypatch.setattr(passages, "SHARD_BYTES", shard_bytes)
    texts = {r["doc_id"]: (r["text"] or "").encode() for r in related.collect()}
    count = Counter(t[i:i + 400] for t in texts.values() for i in range(len(t) - 399))
    for row in passages.without_repeats(related).collect():
        text = texts[row["doc_id"]]
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 399):
            if count[text[i:i + 400]] > 1:
                gone[i:i + 400] = True
        assert row["kept"] == np.frombuffer(text, np.uint8)[~gone].tobytes()
        assert sum(s["stop"] - s["start"] for s in row["spans"]) == gone.sum()


def test_passages_of_rows_without_or_with_repeated_ids(spark):
    shared, own = prose(300, 90), [prose(301 + i, 120) for i in range(5)]
    rows = [(None, f"{own[0]} {shared}"), (None, own[1]), (1, f"{shared} {own[2]}"), (1, own[3]), (2, own[4]), (2, own[4])]
    found = passages.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    kept = sorted((r["doc_id"] or 0, bytes(r["kept"]).decode()) for r in found)
    assert kept == sorted([(0, own[0] + " "), (0, own[1]), (1, " " + own[2]), (1, own[3]), (2, ""), (2, "")])


def test_repeated_lines_go_and_copied_documents_stay(documents):
    notice = "All rights in this made up notice are reserved, 2019."
    texts = [f"{prose(i, 9)}\n{notice}\n{prose(i + 50, 9)}" for i in range(5)] + [f"{prose(9, 9)}\n{notice.replace('2019', '2018')}\n\n{prose(8, 9)}"]
    copy = f"{prose(20, 9)}\n{prose(21, 9)}"
    found = {r["doc_id"]: r for r in lines.remove_repeated_lines(documents([*texts, copy, copy])).collect()}
    assert [found[i]["lines_removed"] for i in range(1, 9)] == [0, 1, 1, 1, 1, 1, 0, 0]
    assert found[6]["text"] == f"{prose(9, 9)}\n\n{prose(8, 9)}"
    assert found[8]["text"] == copy


def test_each_line_stays_once_whatever_stands_around_it(spark, documents):
    shared, notice = "\n".join(prose(30 + i, 9) for i in range(4)), prose(40, 9)
    texts = [f"{shared}\n{prose(1, 9)}", f"{prose(2, 9)}\n{shared}", shared, f"{prose(3, 9)}\n\n{notice}\n\nyes\nyes\nyes",
             f"{prose(4, 9)}\n\n{notice}\n\n{prose(5, 9)}", *[f"{notice}\n{prose(6, 9)}"] * 5]
    table = documents(texts).unionByName(documents([f"{prose(7, 9)}\n{prose(7, 9)}"]).selectExpr("null as doc_id", "text", "lang", "source", "n_chars"))
    found = lines.remove_repeated_lines(table).collect()
    assert {r["doc_id"]: r["lines_removed"] for r in found} == {1: 0, 2: 4, 3: 4, 4: 2, 5: 1, **dict.fromkeys(range(6, 11), 1), None: 1}
    left = {line for r in found for line in r["text"].split("\n")}
    assert left - {""} == {line for text in [*texts, prose(7, 9)] for line in text.split("\n")} - {""}


def test_close_lines_go_beside_equal_neighbours(documents):
    lead, notice = prose(50, 9), prose(51, 9)
    other = notice[:20] + "q" + notice[21:]
    texts = [notice, other, f"{lead}\n{notice}\n{prose(52, 9)}", f"{lead}\n{other}\n{prose(53, 9)}"]
    found = {r["doc_id"]: r["text"] for r in lines.remove_repeated_lines(documents(texts)).collect()}
    assert found == {1: notice, 2: "", 3: f"{lead}\n{prose(52, 9)}", 4: prose(53, 9)}


@pytest.mark.parametrize("edits", [1, 2, 3])
def test_segment_join_finds_every_close_pair(spark, edits):
    from pyspark.sql import functions as F
    random = np.random.default_rng(edits)
    texts = set()
    for i in range(25):
        line = prose(i, 6)
        texts.add(line)
        for n in range(edits + 2):
            other = list(line)
            for _ in range(n):
                at = int(random.integers(0, len(other)))
                other[at:at + int(random.integers(0, 2))] = ["q"] * int(random.integers(0, 2))
            texts.add("".join(other))
    table = spark.createDataFrame(list(enumerate(sorted(texts))), "hash long, line string")
    found = lines.near_lines(table, lambda length: F.lit(edits))
    close = table.alias("a").join(table.alias("b"), F.expr(f"a.hash < b.hash and levenshtein(a.line, b.line) <= {edits}")).select("a.hash", "b.hash")
    expected = {tuple(r) for r in close.collect()}
    assert len(expected) > 25
    assert {tuple(r) for r in found.collect()} == expected


def test_a_line_goes_only_if_a_close_one_stays(documents):
    first = prose(70, 5)[:30].replace(" ", "_")
    chain = [first]
    for k in range(5):
        chain.append(chain[-1][:4 * k] + "Q" + chain[-1][4 * k + 1:])
    left = lines.remove_repeated_lines(documents(["\n".join(chain)])).collect()[0]["text"].split("\n")
    assert left == chain[::2]


def test_versions_of_a_line_are_compared_with_the_first_one(documents, monkeypatch):
    notice, compared = prose(71, 12)[:50], []
    versions = [notice] + [notice[:i] + letter + notice[i + 1:] for i in range(50) for letter in "QXZ"]

    def counted(table, purpose, store=lines.stored):
        rows = store(table, purpose)
        if purpose == "likely-pairs":
            compared.append(rows.count())
        return rows

    monkeypatch.setattr(lines, "stored", counted)
    left = {r["doc_id"] for r in lines.remove_repeated_lines(documents(versions)).collect() if r["text"]}
    assert left == {1}
    assert sum(compared) <= len(versions)


def test_first_versions_leave_the_same_lines(documents, monkeypatch):
    random, texts = np.random.default_rng(4), []
    for i in range(8):
        line = prose(300 + i, 7)
        for n in random.integers(0, 4, 12):
            other = list(line)
            for at in random.choice(len(line), n, replace=False):
                other[at] = "Q"
            texts.append("".join(other))
    texts = documents([texts[i] for i in random.permutation(len(texts))])

    def left(crowded):
        monkeypatch.setattr(lines, "CROWDED", crowded)
        return {(r["doc_id"], r["text"]) for r in lines.remove_repeated_lines(texts).collect()}

    assert left(0) == left(1 << 40)


def test_many_repeated_lines_in_long_documents(documents):
    text = "\n".join(f"{i * i} {i}" for i in range(60_000))
    found = {r["doc_id"]: (len(r["text"]), r["lines_removed"]) for r in lines.remove_repeated_lines(documents([text, text + "\nend"])).collect()}
    assert found == {1: (len(text), 0), 2: (3, 60_000)}


def test_longer_lines_may_have_more_edits(spark):
    # Made-up lines around the lengths at which one more edit is allowed, with letters changed, left out and added.
    random, rows = np.random.default_rng(7), []
    for i, length in enumerate([18, 19, 20, 21, 39, 40, 41, 42, 79, 80, 82, 83, 160, 163, 200, 321]):
        line = prose(200 + i, 80)[:length].replace(" ", "_")
        rows.append(line)
        for n in range(1, 8):
            other = list(line)
            for at in random.choice(length, n, replace=False):
                other[at] = random.choice(["", "Q", other[at] + "Q"])
            rows.append("".join(other))
    rows = sorted(set(rows))

    def distance(a, b):
        last = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            now = [i]
            for j, y in enumerate(b, 1):
                now.append(min(last[j] + 1, now[-1] + 1, last[j - 1] + (x != y)))
            last = now
        return last[-1]

    expected = {(i, j) for i, a in enumerate(rows) for j, b in enumerate(rows) if i < j and abs(len(a) - len(b)) < 7
                and distance(a, b) <= (min(len(a), len(b)) // 20).bit_length()}
    found = lines.near_lines(spark.createDataFrame(list(enumerate(rows)), "hash long, line string"))
    assert len(expected) > 40
    assert {tuple(r) for r in found.collect()} == expected


def test_benchmark_items_are_found_in_long_documents(spark, documents):
    items = [prose(100 + i, 12 + i) for i in range(6)]
    long = prose(5, 4000)
    texts = [f"{long[:9000]} {items[0].upper()}, {long[9000:]}", edited(items[1], 12), edited(items[2], 6), items[3] + " " + items[4], long, "so it is", "so it is not", None]
    table = spark.createDataFrame([*enumerate(items), (6, "So it, is!"), (7, None), (8, ""), (None, "x")], "item_id long, text string")
    found = {r["doc_id"]: r["items"] for r in decontamination.with_benchmark_items(documents(texts), table, block=3).collect()}
    assert found == {1: [0], 2: [1], 3: [], 4: [3, 4], 5: [], 6: [6], 7: [6], 8: []}


def test_short_benchmark_items_are_found_in_long_documents(spark, documents):
    long = prose(5, 4000)
    texts = [f"{long[:9000]} Who wrote Quux? {long[9000:]}", f"{long} who wrote", "zyx", f"wrote quux who {long}", f"{long} zyx"]
    table = spark.createDataFrame([(1, "who wrote quux"), (2, "ZYX"), (3, prose(9, 5))], "item_id long, text string")
    found = {r["doc_id"]: r["items"] for r in decontamination.with_benchmark_items(documents(texts), table).collect()}
    assert found == {1: [1], 2: [], 3: [2], 4: [], 5: [2]}


def test_odd_and_missing_rows(spark, odd_documents, no_documents):
    n = odd_documents.count()
    items = spark.createDataFrame([(1, "x"), (1, "x")], "item_id long, text string")
    for table, expected in ((odd_documents, n), (no_documents, 0)):
        assert simhash.near_duplicates(table).count() == expected
        assert passages.without_repeats(table).count() == expected
        cleaned = lines.remove_repeated_lines(table)
        assert cleaned.count() == expected
        assert set(cleaned.columns) == {*table.columns, "lines_removed"}
        assert decontamination.with_benchmark_items(table, items).count() == expected
        assert decontamination.with_benchmark_items(table, items.limit(0)).count() == expected
