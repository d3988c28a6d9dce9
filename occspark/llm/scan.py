"""Words of many texts at once, as numpy arrays over one byte buffer.

An Arrow string column keeps its texts end to end as UTF-8 bytes.  The
functions here split and hash all words of a batch with array operations, so
no Python code runs per word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
SLICE_BYTES = 1 << 21

#: 1 for bytes that belong to a word when words are runs of letters and digits
#: (bytes of non-ASCII characters count as letters).
LETTERS = np.zeros(256, bool)
LETTERS[128:] = True
for _range in (b"09", b"AZ", b"az"):
    LETTERS[_range[0]:_range[1] + 1] = True
#: 1 for every byte but ASCII white space.
VISIBLE = np.ones(256, bool)
VISIBLE[[32, 9, 10, 11, 12, 13]] = False


def buffer_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offset at which each text begins (one more at the end)."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None and len(at) else np.zeros(0, np.uint8)
    return raw, at - at[0] if len(at) else np.zeros(1, np.int64)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any bits of the result can serve as a bucket."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(n: int, base: np.uint64, kept: dict = {}) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2**64; kept for the next batch."""
    if base not in kept or len(kept[base]) < n:
        table = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        table[0] = 1
        kept[base] = np.multiply.accumulate(table)
    return kept[base][:n]


def prefix_sums(raw: np.ndarray) -> np.ndarray:
    """Polynomial sums of all prefixes, from which :func:`span_hashes` takes the hash of any span."""
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_powers(len(raw), _BASE) * (raw.astype(np.uint64) + np.uint64(1)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes from each ``start`` to its ``end``, the same wherever they stand."""
    return mixed((sums[end] - sums[start]) * _powers(len(sums), _INVERSE)[start])


def slices(column: pa.Array, limit: int | None = None):
    """Yield (first row, last row + 1, bytes, offsets) of runs of texts of about ``limit`` bytes.

    Array work needs some 30 bytes for each byte of text, so a batch is taken in
    parts; a longer text is a part of its own and is never cut.
    """
    raw, at = buffer_of(column)
    limit, row, rows = limit or SLICE_BYTES, 0, len(at) - 1
    while row < rows:
        last = max(row + 1, int(np.searchsorted(at, at[row] + limit, side="right")) - 1)
        yield row, last, raw[at[row]:at[last]], at[row:last + 1] - at[row]
        row = last


class Words:
    """All words of a buffer of texts: ``doc`` (index of the text), ``start`` and ``end`` in bytes."""

    def __init__(self, raw: np.ndarray, at: np.ndarray, inside: np.ndarray = LETTERS):
        n = len(raw)
        flags = np.zeros(n + 2, np.int8)
        flags[1:-1] = inside[raw]
        step = np.diff(flags)
        starts, ends = np.flatnonzero(step == 1), np.flatnonzero(step == -1)
        # A word never runs on into the next text.
        cuts = at[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < n)]
        cuts = np.unique(cuts[flags[cuts].astype(bool) & flags[cuts + 1].astype(bool)]) if len(cuts) else cuts
        if len(cuts):
            starts, ends = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))
        self.raw, self.start, self.end = raw, starts, ends
        self.doc = np.searchsorted(at, starts, side="right") - 1
        self._sums = None

    def hashes(self, longest: int | None = None) -> np.ndarray:
        """A 64-bit hash of each word, or of its first ``longest`` bytes."""
        if self._sums is None:
            self._sums = prefix_sums(self.raw)
        end = self.end if longest is None else np.minimum(self.end, self.start + longest)
        return span_hashes(self._sums, self.start, end)


def shingles(words: Words, texts: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The text and a 64-bit hash of every run of ``size`` words; a shorter text is one shingle of all its words."""
    hashes, count = words.hashes(), np.bincount(words.doc, minlength=texts)
    first = np.cumsum(count) - count
    docs, found = [], []
    for n in range(1, size + 1):
        start = first[count == n] if n < size else np.flatnonzero(words.doc[:len(hashes) - n + 1] == words.doc[n - 1:]) if len(hashes) >= n else first[:0]
        total = np.full(len(start), n, np.uint64)
        for j in range(n):
            total = total * _BASE + hashes[start + j]
        docs.append(words.doc[start])
        found.append(mixed(total))
    return np.concatenate(docs), np.concatenate(found)


def per_text(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Sum ``values`` (one for each byte) over each text."""
    sums = np.zeros(len(values) + 1, np.float64)
    np.cumsum(values, out=sums[1:])
    return sums[at[1:]] - sums[at[:-1]]
