"""Packing token sequences of fixed length from documents, with hardly any padding.

Documents become token ids and are cut into pieces.  Only the histogram of piece
lengths, which has at most as many entries as a sequence has tokens, is needed to
decide how sequences are made up: the packer goes from the longest length to the
shortest and puts each on the emptiest open pack, counting packs of the same make-up
together as one pattern.  Each place in a pattern then takes a run of the pieces of
its length by their rank, so pieces find their sequences by a join.
"""

from __future__ import annotations

import heapq
import json
import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from occspark.llm.tables import read_table, text_or_empty, with_fields
from occspark.operators.sequence import number_within_key
from occspark.sinks.stage import stored

CAPACITY = 2048
END_ID = 1
#: The split pattern of the byte-level vocabulary.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def load_tokenizer(path: str, kept: dict = {}):
    """An encoder for a byte-level BPE vocabulary in a tokenizers JSON file; read once in each process.

    A token's id in such a file is its merge rank, which is all that the faster encoder needs
    besides the added tokens.
    """
    if path not in kept:
        import tiktoken

        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        shifted = [b for b in range(256) if b not in set(plain)]
        byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(shifted)}
        with open(path, encoding="utf-8") as file:
            read = json.load(file)
        special = {t["content"]: t["id"] for t in read["added_tokens"]}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in read["model"]["vocab"].items() if token not in special}
        kept[path] = tiktoken.Encoding(os.path.basename(path), pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)
    return kept[path]


def encode(text: str, path: str, kept: dict = {}) -> np.ndarray:
    """The token ids of a text.

    The faster encoder gives up on a run of about a million blanks; such a text goes to the
    library that the vocabulary file is made for.
    """
    try:
        return load_tokenizer(path).encode_to_numpy(text, allowed_special="all")
    except ValueError:
        from tokenizers import Tokenizer

        if path not in kept:
            kept[path] = Tokenizer.from_file(path)
        return np.array(kept[path].encode(text, add_special_tokens=False).ids, np.uint32)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """The token ids of every document, in pieces of ``capacity`` and one of what remains.

    Columns: doc_id, start (tokens before the piece), length, ids (unsigned 32-bit,
    little-endian), doc_tokens.  Each document ends with ``end_id``, so a null or
    empty text is one piece of one token.  Repeated rows give repeated pieces.  Where a
    text spells out an added token of the vocabulary, it gets the id of that token.
    """
    def cut(batches):
        for batch in batches:
            rows, ids = [], []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                tokens = np.append(encode(text.as_py(), tokenizer), np.uint32(end_id)).astype("<u4")
                for start in range(0, len(tokens), capacity):
                    piece = tokens[start:start + capacity]
                    rows.append((doc, start, len(piece), len(tokens)))
                    ids.append(piece.tobytes())
            doc, start, length, total = zip(*rows) if rows else ((),) * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc, batch.schema.field("doc_id").type), *(pa.array(x, pa.int64()) for x in (start, length)),
                 pa.array(ids, pa.binary()), pa.array(total, pa.int64())],
                ["doc_id", "start", "length", "ids", "doc_tokens"])

    texts = docs.select("doc_id", text_or_empty().alias("text"))
    return texts.mapInArrow(cut, with_fields(texts.select("doc_id"), "start long, length long, ids binary, doc_tokens long"))


@dataclass(frozen=True)
class Pattern:
    """``count`` sequences made up of pieces of these ``lengths``."""

    lengths: tuple[int, ...]
    count: int


def pack_histogram(histogram: dict[int, int], capacity: int) -> list[Pattern]:
    """Shortest-pack-first over a histogram of lengths, longest lengths first."""
    open_packs: list[tuple[int, int, tuple[int, ...], int]] = []  # (tokens, tie, lengths, count)
    closed, tie = [], 0
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            if open_packs and open_packs[0][0] + length <= capacity:
                tokens, _, lengths, count = heapq.heappop(open_packs)
            else:
                # As many of this length as fit, so that a frequent short length takes few steps.
                fit = min(left, capacity // length)
                tie += 1
                heapq.heappush(open_packs, (length * fit, tie, (length,) * fit, left // fit))
                left %= fit
                continue
            used = min(left, count)
            left -= used
            tie += 2
            if tokens + length < capacity:
                heapq.heappush(open_packs, (tokens + length, tie, (*lengths, length), used))
            else:
                closed.append(Pattern((*lengths, length), used))
            if count > used:
                heapq.heappush(open_packs, (tokens, tie + 1, lengths, count - used))
    return closed + [Pattern(lengths, count) for _, _, lengths, count in open_packs]


def places(patterns: list[Pattern]) -> list[tuple[int, int, int, int, int]]:
    """For each place in each pattern: its length, the first and last rank that it takes, first sequence, offset."""
    rows, taken, sequence = [], {}, 0
    for pattern in patterns:
        offset = 0
        for length in pattern.lengths:
            first = taken.get(length, 0) + 1
            taken[length] = first + pattern.count - 1
            rows.append((length, first, taken[length], sequence, offset))
            offset += length
        sequence += pattern.count
    return rows


def pack(pieces: DataFrame, order: list[str], capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece, by its ``length`` (1 to ``capacity``).

    ``order`` ranks pieces of equal length; ties get places of their own.  The
    table of places grows with ``capacity`` and not with the pieces.
    """
    spark = pieces.sparkSession
    histogram = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    table = spark.createDataFrame(places(pack_histogram(histogram, capacity)),
                                  "length long, first long, last long, sequence long, offset long")
    ranked = number_within_key(pieces.drop("sequence_id", "offset"), ["length"], order, "_rank")
    return (ranked.join(F.broadcast(table), (ranked["length"] == table["length"])
                        & ranked["_rank"].between(table["first"], table["last"]))
            .select(*(ranked[c] for c in ranked.columns if c != "_rank"),
                    (table["sequence"] + ranked["_rank"] - table["first"]).alias("sequence_id"), table["offset"]))


def packed_documents(spark: SparkSession, sf_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its ids."""
    return pack_documents(read_table(spark, sf_dir, "documents"), tokenizer)


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Tokenize and pack ``docs``; ``tokenizer`` defaults to the byte-level vocabulary in TOKENIZER_DIR."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = token_pieces(docs, path, capacity).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return (pack(stored(pieces, "pieces"), ["doc_id", "start"], capacity)
            .select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"))
