"""Packed sequences: exact round trip to token ids, little padding, odd rows."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from occspark.llm import packing

from .conftest import prose


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_sequences_hold_every_token_once(spark, documents, odd_documents, vocabulary):
    docs = documents([prose(i, 3 + i * i % 900) for i in range(120)], 100).unionByName(odd_documents.select("doc_id", "text", "lang", "source", "n_chars"))
    plain = Tokenizer.from_file(vocabulary)
    expected = sorted(str([*plain.encode(r["text"] or "", add_special_tokens=False).ids, 1]) for r in docs.collect())
    pieces = packing.token_pieces(docs, vocabulary)
    rows = packing.pack(pieces, ["doc_id", "start"]).collect()

    texts, copies = {}, {}
    for r in sorted(rows, key=lambda r: (str(r["doc_id"]), r["start"])):
        assert len(r["ids"]) == 4 * r["length"] and 0 < r["length"] <= packing.CAPACITY
        texts.setdefault((r["doc_id"], r["start"]), []).append(np.frombuffer(r["ids"], "<u4").tolist())
    for (doc, start), ids in texts.items():
        for i, piece in enumerate(ids):
            copies.setdefault((doc, i), []).extend(piece)
    assert sorted(map(str, copies.values())) == expected

    sequences = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= packing.CAPACITY
    assert sorted(sequences) == list(range(len(sequences)))


def test_added_tokens_in_a_text_keep_their_ids(documents, vocabulary):
    texts = ["a<|endoftext|>b", "a  <|endoftext|>\n\n b", "<|endoftext|>" * 2, "<|endoftext|", "<|endoftext|> "]
    plain = Tokenizer.from_file(vocabulary)
    found = {r["doc_id"]: np.frombuffer(r["ids"], "<u4").tolist() for r in packing.token_pieces(documents(texts), vocabulary).collect()}
    assert found == {i: [*plain.encode(t, add_special_tokens=False).ids, packing.END_ID] for i, t in enumerate(texts, 1)}
    assert found[1] == [64, 50256, 65, packing.END_ID]


def test_histogram_packing_wastes_little():
    random = np.random.default_rng(0)
    lengths, counts = np.unique(np.minimum(random.lognormal(6, 1, 50_000).astype(int) + 1, 2048), return_counts=True)
    histogram = dict(zip(lengths.tolist(), counts.tolist()))
    patterns = packing.pack_histogram(histogram, 2048)
    packed = {}
    for p in patterns:
        assert sum(p.lengths) <= 2048
        for n in p.lengths:
            packed[n] = packed.get(n, 0) + p.count
    assert packed == histogram
    assert (lengths * counts).sum() > 0.99 * 2048 * sum(p.count for p in patterns)


def test_no_documents(no_documents, vocabulary):
    assert packing.pack_documents(no_documents, vocabulary).count() == 0


@pytest.mark.parametrize("blank", [" ", "\n"])
def test_very_long_runs_of_blanks(vocabulary, blank):
    text = f"from{blank * 2_000_000}to <|endoftext|>"
    assert packing.encode(text, vocabulary).tolist() == Tokenizer.from_file(vocabulary).encode(text, add_special_tokens=False).ids
