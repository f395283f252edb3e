"""Entropy coding of token ids: static range asymmetric numeral systems over many lanes at once.

A segment of tokens shares one frequency table. Its tokens are cut into blocks that are coded
independently; inside a block, token ``i`` goes to lane ``i % lanes``, and all lanes advance
together as numpy arrays into one interleaved stream. Every few steps the lanes' states and the
place in the stream are kept as a checkpoint, so decoding can also start inside a block, and every
block carries a checksum of its ids.
"""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

import numpy as np

TABLE_BITS = 20
LANES = 4096
BLOCK_TOKENS = 1 << 20
CHECKPOINT_STEPS = 128
_LOW = np.uint64(1 << 31)
_BITS, _WORD = np.uint64(TABLE_BITS), np.uint64(32)


@dataclass(frozen=True)
class Table:
    """Token ids that occur and their frequencies, which add up to ``2 ** TABLE_BITS``."""

    ids: np.ndarray
    frequency: np.ndarray

    @classmethod
    def of(cls, tokens: np.ndarray) -> Table:
        ids, counts = np.unique(tokens, return_counts=True)
        if len(ids) > 1 << TABLE_BITS:
            raise ValueError(f"{len(ids)} different tokens do not fit a table of {1 << TABLE_BITS}")
        frequency = np.maximum(1, counts * (1 << TABLE_BITS) // max(len(tokens), 1))
        spare = (1 << TABLE_BITS) - int(frequency.sum())
        if len(ids) and spare > 0:
            frequency[np.argmax(frequency)] += spare
        elif spare < 0:  # rare tokens were rounded up: the most frequent ones give way
            order = np.argsort(-frequency, kind="stable")
            room = np.cumsum(frequency[order] - 1)
            give = np.minimum(room, -spare)
            frequency[order] -= np.diff(np.concatenate([[0], give]))
        return cls(ids.astype(np.uint32), frequency.astype(np.uint32))

    def pack(self) -> bytes:
        return self.ids.tobytes() + self.frequency.tobytes()

    @classmethod
    def unpack(cls, data: bytes) -> Table:
        both = np.frombuffer(data, np.uint32).reshape(2, -1)
        return cls(both[0], both[1])


def _by_id(table: Table) -> tuple[np.ndarray, np.ndarray]:
    """Frequency and start of each id's range, indexed by id."""
    frequency, start = (np.zeros(int(table.ids.max(initial=0)) + 1, np.uint64) for _ in range(2))
    frequency[table.ids] = table.frequency
    start[table.ids] = np.cumsum(table.frequency, dtype=np.uint64) - table.frequency
    return frequency, start


def encode_block(tokens: np.ndarray, table: Table) -> dict[str, object]:
    """Code one block: ``n``, ``lanes``, ``words`` (the stream), ``states``, ``places`` and ``crc``.

    ``states`` and ``places`` hold one checkpoint for every :data:`CHECKPOINT_STEPS` steps, the
    first of them for the block's start.
    """
    n = len(tokens)
    lanes = max(1, min(LANES, n // 64))
    steps = -(-n // lanes)
    frequency, start = _by_id(table)
    f, c = frequency[tokens], start[tokens]
    # A state at or above this gives up a word first, so that coding the token cannot overflow.
    limit = f << np.uint64(31 - TABLE_BITS + 32)
    gap = np.uint64(1 << TABLE_BITS) - f
    state = np.full(lanes, _LOW)
    words: list[np.ndarray] = []
    written, states, places = 0, [], []
    for step in range(steps - 1, -1, -1):  # the decoder runs forwards, so the coder runs backwards
        a, b = step * lanes, min(n, (step + 1) * lanes)
        x = state[: b - a]
        full = x >= limit[a:b]
        if full.any():
            words.append(x[full].astype(np.uint32)[::-1])
            written += len(words[-1])
            x = np.where(full, x >> _WORD, x)
        over = x // f[a:b]
        # over * 2**TABLE_BITS + x % f + start
        state[: b - a] = over * gap[a:b] + x + c[a:b]
        if step % CHECKPOINT_STEPS == 0:
            states.append(state.copy())
            places.append(written)
    stream = np.concatenate(words)[::-1] if words else np.zeros(0, np.uint32)
    return {
        "n": n,
        "lanes": lanes,
        "words": stream.tobytes(),
        "states": b"".join(s.tobytes() for s in reversed(states)),
        "places": np.array([written - p for p in reversed(places)], np.int64).tobytes(),
        "crc": crc32(np.ascontiguousarray(tokens, np.uint32)),
    }


def decode_block(block: dict[str, object], table: Table, checkpoint: int = 0) -> np.ndarray:
    """The block's ids from a checkpoint on (0: all, then the checksum is tested)."""
    n, lanes = block["n"], block["lanes"]
    words = np.frombuffer(block["words"], np.uint32).astype(np.uint64)
    state = np.frombuffer(block["states"], np.uint64).reshape(-1, lanes)[checkpoint].copy() if n else None
    place = int(np.frombuffer(block["places"], np.int64)[checkpoint]) if n else 0
    frequency = table.frequency.astype(np.uint64)
    start = np.cumsum(frequency) - frequency
    kind = np.uint16 if len(table.ids) <= 1 << 16 else np.uint32
    symbols = np.repeat(np.arange(len(table.ids), dtype=kind), table.frequency)
    first = checkpoint * CHECKPOINT_STEPS * lanes
    out = np.empty(n - first, kind)
    mask = np.uint64((1 << TABLE_BITS) - 1)
    for a in range(first, n, lanes):
        b = min(n, a + lanes)
        x = state[: b - a]
        slot = x & mask
        symbol = symbols[slot]
        out[a - first : b - first] = symbol
        x = frequency[symbol] * (x >> _BITS) + slot - start[symbol]
        short = np.flatnonzero(x < _LOW)
        x[short] = (x[short] << _WORD) | words[place : place + len(short)]
        place += len(short)
        state[: b - a] = x
    ids = table.ids[out] if n else np.zeros(0, np.uint32)
    if not checkpoint and crc32(ids) != block["crc"]:
        raise ValueError("a token block does not match its checksum")
    return ids
