"""Whole texts of an Arrow batch as flat numpy arrays.

Working on the concatenated UTF-8 bytes of many texts keeps Python out of the inner loops. Pieces
of bounded size keep the temporary arrays, which take several times the bytes of the text, small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20

_UPPER_TO_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
#: Bytes that part words: ASCII white space, or everything ASCII but letters.
SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
NOT_LETTERS = np.array([c < 128 and not chr(c).isalpha() for c in range(256)])

# Multipliers for 64-bit mixing: odd constants of the splitmix64 generator.
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(data, bounds)``: text ``i`` is ``data[bounds[i]:bounds[i + 1]]``; NULL reads as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def pieces(bounds: np.ndarray, limit: int = PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Cut texts into runs ``[i, j)`` of at most ``limit`` bytes; a longer text stands alone."""
    i, n = 0, len(bounds) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(bounds, bounds[i] + limit, side="right")) - 1)
        yield i, j
        i = j


def mix(x: np.ndarray) -> np.ndarray:
    """A well-mixed 64-bit hash of each 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_1
    x = (x ^ (x >> np.uint64(27))) * _MIX_2
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for ``i`` in ``0..n - 1``; a worker keeps the longest run it made."""
    if len(_powers.get(base, ())) < n:
        out = np.full(max(n, PIECE_BYTES), base, dtype=np.uint64)
        out[0] = 1
        _powers[base] = np.multiply.accumulate(out)
    return _powers[base][:n]


def span_hashes(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span of ``data``.

    A polynomial in the (scrambled) bytes, taken from prefix sums and shifted back to the span's
    own start, so the work does not depend on how spans overlap.
    """
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers(_BASE, len(data)), out=sums[1:])
    back = powers(_BASE_INVERSE, len(data))
    return mix((sums[start + size] - sums[start]) * back[start] + size.astype(np.uint64))


def word_spans(data: np.ndarray, bounds: np.ndarray, between: np.ndarray) -> tuple[np.ndarray, ...]:
    """Words of every text: ``(lower-cased bytes, starts, stops, first)``.

    ``first`` holds each text's first word (with a closing total), so text ``i`` has the words
    ``first[i]:first[i + 1]``. Only A-Z are lower-cased.
    """
    none = np.zeros(0, np.int64)
    if len(data) == 0:
        return data, none, none, np.zeros(len(bounds), np.int64)
    lower = np.frombuffer(data.tobytes().translate(_UPPER_TO_LOWER), dtype=np.uint8)
    inside = ~between[lower]
    start = inside.copy()
    start[1:] &= ~inside[:-1]
    begins = bounds[:-1][bounds[:-1] < len(data)]
    start[begins] = inside[begins]  # a word never continues from the text before
    stop = inside.copy()
    stop[:-1] &= ~inside[1:]
    ends = bounds[1:][bounds[1:] > 0] - 1
    stop[ends] = inside[ends]
    starts = np.flatnonzero(start)
    return lower, starts, np.flatnonzero(stop) + 1, np.searchsorted(starts, bounds)


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words (runs without ASCII white space) and each text's first word."""
    lower, starts, stops, first = word_spans(data, bounds, SPACES)
    return (span_hashes(lower, starts, stops - starts) if len(starts) else np.zeros(0, np.uint64)), first


def shingle_hashes(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``size`` words of every text; a shorter text is one shingle as a whole.

    Returns hashes in text order and each text's first position, as :func:`word_hashes` does. A
    text without words has no shingles.
    """
    counts = np.diff(first)
    n = np.where(counts >= size, counts - size + 1, (counts > 0).astype(np.int64))
    out_first = np.concatenate([[0], np.cumsum(n)])
    if len(words) == 0:
        return np.zeros(0, np.uint64), out_first
    padded = np.concatenate([words, np.zeros(size - 1, np.uint64)])
    total = np.zeros(len(words), np.uint64)
    weight = powers(_BASE, size + 1)[1:]
    for k in range(size):
        total += padded[k : k + len(words)] * weight[k]
    short = np.flatnonzero((counts > 0) & (counts < size))
    for i in short:
        own = words[first[i] : first[i + 1]]
        total[first[i]] = np.sum(own * weight[: len(own)], dtype=np.uint64) + np.uint64(len(own))
    where = np.repeat(first[:-1] - out_first[:-1], n) + np.arange(out_first[-1])
    return mix(total[where]), out_first
