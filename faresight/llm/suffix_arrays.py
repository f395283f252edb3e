"""Suffix arrays and common-prefix lengths of byte strings, in numpy."""

from __future__ import annotations

import numpy as np


def _eight_bytes(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one little-endian number, zeros past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray((len(data),), "<u8", padded.tobytes(), 0, (1,)).copy()


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in lexicographic order (Larsson-Sadakane refinement).

    ``data`` holds fewer than 2**31 bytes.

    Suffixes are grouped by their first eight bytes; each pass doubles the compared length by
    sorting, inside every group that still has several members, by the rank of the suffix that
    many bytes further on.
    """
    n = len(data)
    if n == 0:
        return np.zeros(0, np.int32)
    key = _eight_bytes(data).byteswap()
    order = np.argsort(key)
    key = key[order]
    new = np.concatenate([[True], key[1:] != key[:-1]])
    heads = np.flatnonzero(new)
    order = order.astype(np.int32)
    rank = np.empty(n, np.int32)
    rank[order] = np.repeat(heads, np.diff(np.append(heads, n)))
    open_ = np.flatnonzero(~(new & np.append(new[1:], True)))  # places in groups of several
    length = 8
    while len(open_):
        at = order[open_]
        ahead = at + length
        # A suffix that ends within the compared length sorts before the rest, shortest first.
        second = np.where(ahead < n, rank[np.minimum(ahead, n - 1)] + length + 1, n - at)
        key = (rank[at].astype(np.uint64) << np.uint64(32)) | second.astype(np.uint64)
        sort = np.argsort(key)
        key, at = key[sort], at[sort]
        order[open_] = at
        new = np.concatenate([[True], key[1:] != key[:-1]])
        heads = np.flatnonzero(new)
        rank[at] = np.repeat(open_[heads], np.diff(np.append(heads, len(at))))
        open_ = open_[~(new & np.append(new[1:], True))]
        length *= 2
    return order


def common_prefixes(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Length of the common prefix of each suffix in ``order`` with the one before it (first: 0).

    Kasai's observation: moving on by one byte shortens the common prefix by one at most. A suffix
    preceded by the same byte as its neighbour inherits exactly that length, so only the others
    are compared, eight bytes at a time.
    """
    n = len(data)
    if n == 0:
        return np.zeros(0, np.int32)
    before = np.full(n, -1, np.int32)
    before[order[1:]] = order[:-1]
    i = np.arange(n, dtype=np.int32)
    inherits = np.zeros(n, bool)
    inherits[1:] = (before[1:] > 0) & (data[before[1:] - 1] == data[:-1])
    own = np.flatnonzero(~inherits & (before >= 0))
    words = _eight_bytes(data)
    length = np.zeros(len(own), np.int64)
    active = np.arange(len(own))
    while len(active):
        a, b = own[active] + length[active], before[own[active]] + length[active]
        inside = np.maximum(a, b) < n
        active, a, b = active[inside], a[inside], b[inside]
        differ = words[a] ^ words[b]
        same = np.full(len(active), 8, np.int64)
        some = np.flatnonzero(differ)
        low = differ[some] & (~differ[some] + np.uint64(1))
        same[some] = np.frexp(low.astype(np.float64))[1].astype(np.int64) - 1 >> 3
        length[active] += np.minimum(same, n - np.maximum(a, b))
        active = active[same == 8]
    reach = np.zeros(n, np.int32)
    reach[own] = own + length
    if before[order[0]] < 0:
        reach[order[0]] = order[0]
    by_position = np.maximum.accumulate(reach) - i
    return by_position[order]
