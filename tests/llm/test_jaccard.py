"""Groups of documents by shared shingles, against comparing all pairs."""

import numpy as np
import pytest

from occspark.llm import jaccard

from .conftest import prose
from .test_duplicates import edited


def brute(rows, percent=80):
    sets = []
    for _, text in rows:
        words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ")
        words = [w for w in words if w]
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                x, y = group[i], group[j]
                group = [min(x, y) if g in (x, y) else g for g in group]
    ids = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in group}
    return sorted(((r[0], len(s), ids[g]) for r, s, g in zip(rows, sets, group)), key=repr)


def found(docs):
    return sorted((tuple(r) for r in jaccard.similar_documents(docs).collect()), key=repr)


@pytest.fixture(scope="module")
def related(documents):
    """Made up texts: chains of growing distance, sizes about the limit, shared passages, short and empty ones."""
    base = [prose(i, 120) for i in range(6)]
    chain = [base[0]]
    for k in range(12):
        chain.append(edited(chain[-1], 9 * k))
    limit = [base[1] + " " + prose(90 + k, k) for k in range(20, 34)]
    passage = prose(60, 100)
    mixed = [f"{passage} {prose(200 + k, 10 + k)}" for k in range(25)]
    short = ["One two", "one TWO", "one two three four five six", "one two three four five", None, "", " \n", "x"]
    texts = base + chain + limit + mixed + short + [base[2]] * 5
    random = np.random.default_rng(1)
    return documents([texts[i] for i in random.permutation(len(texts))])


@pytest.mark.parametrize("tile", [4096, 3])
def test_groups_match_comparing_all_pairs(related, monkeypatch, tile):
    monkeypatch.setattr(jaccard, "TILE_ROWS", tile)
    monkeypatch.setattr(jaccard, "BROADCAST_IDS", tile - 3)
    assert found(related) == brute([(r["doc_id"], r["text"]) for r in related.collect()])


def test_odd_rows_keep_their_place(odd_documents, no_documents):
    assert found(odd_documents) == brute([(r["doc_id"], r["text"]) for r in odd_documents.collect()])
    assert found(no_documents) == []


def test_bits_apart_never_exceed_what_sets_do_not_share():
    random = np.random.default_rng(2)
    for n in (1, 60, 65, 700):
        a = np.unique(random.integers(0, 2**63, n).astype(np.uint64))
        b = np.union1d(a[: 9 * n // 10], random.integers(0, 2**63, n // 3).astype(np.uint64))
        maps = sorted([jaccard.bitmap(a), jaccard.bitmap(b)], key=len)
        size = np.array([len(m) for m in maps])
        apart = jaccard._bits_apart(np.frombuffer(b"".join(maps), np.uint8), np.cumsum(size) - size, size, np.array([0]), np.array([1]))
        assert apart[0] <= len(np.setxor1d(a, b))
