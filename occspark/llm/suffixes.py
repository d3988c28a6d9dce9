"""Suffix arrays of byte strings in numpy."""

from __future__ import annotations

import numpy as np


#: The smallest number of one byte, of two, and so on.
_BYTES = np.array([1 << 8 * i for i in range(8)], np.uint64)


def _words(text: np.ndarray) -> np.ndarray:
    """At each position the next eight bytes as one number, zeros after the end."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)]).astype(np.uint64)
    words = np.zeros(len(text), np.uint64)
    for i in range(8):
        words = (words << np.uint64(8)) | padded[i:len(text) + i]
    return words


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Positions sorted by what follows them.

    Suffixes are grouped by their first eight bytes.  Each round then sorts the members
    of every group that is left by the rank of the suffix ``known`` bytes on, which
    doubles the bytes that count; groups of one are never touched again.
    """
    n = len(text)
    words = _words(text)
    order = np.argsort(words, kind="stable")
    new = np.ones(n, bool)
    new[1:] = words[order[1:]] != words[order[:-1]]
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    bits, known = int(n).bit_length(), 8
    while True:
        alone = new & np.append(new[1:], True)
        place = np.flatnonzero(~alone)
        if not len(place):
            return order
        at = order[place]
        own, after = rank[at], np.where(at + known < n, rank[np.minimum(at + known, n - 1)] + 1, 0)
        if 3 * bits <= 64:
            # Both ranks and the position fit one number, which sorts far faster than an index does.
            packed = np.sort(((own.astype(np.uint64) << np.uint64(bits) | after.astype(np.uint64)) << np.uint64(bits)) | at.astype(np.uint64))
            at, pair = (packed & np.uint64((1 << bits) - 1)).astype(np.int64), packed >> np.uint64(bits)
            changed = pair[1:] != pair[:-1]
        else:
            by = np.lexsort((after, own))
            at, own, after = at[by], own[by], after[by]
            changed = (own[1:] != own[:-1]) | (after[1:] != after[:-1])
        order[place] = at
        first = np.append(True, changed)
        new[place] = first
        rank[at] = np.maximum.accumulate(np.where(first, place, 0))
        known *= 2


def common_prefixes(text: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """For each place in ``order`` the bytes shared with the suffix before it, ``most`` at most.

    A suffix shares at least as much as the one that starts a byte earlier, less that
    byte.  Positions are visited in strides that are halved, so each begins from what
    its neighbour shares and compares eight bytes at a time from there.
    """
    n = len(text)
    words = np.append(_words(text), np.uint64(0))
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    shared = np.zeros(n, np.int64)

    def extend(at: np.ndarray, known: np.ndarray) -> None:
        has = before[at] >= 0
        at, known = at[has], known[has]
        while len(at):
            a, b = at + known, before[at] + known
            inside = np.minimum(n - np.maximum(a, b), most - known)
            differ = words[np.minimum(a, n)] ^ words[np.minimum(b, n)]
            equal = 8 - np.searchsorted(_BYTES, differ, side="right")
            known = known + np.minimum(equal, np.maximum(inside, 0))
            going = (equal == 8) & (inside > 8)
            shared[at[~going]] = known[~going]
            at, known = at[going], known[going]

    stride = 256
    extend(np.arange(0, n, stride), np.zeros(len(range(0, n, stride)), np.int64))
    while stride > 1:
        stride //= 2
        at = np.arange(stride, n, 2 * stride)
        extend(at, np.maximum(shared[at - stride] - stride, 0))
    return shared[order]
