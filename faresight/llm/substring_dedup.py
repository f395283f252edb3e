"""Exact substring de-duplication: remove byte strings that an earlier document already holds.

Comparing every suffix with every other one would ship the corpus many times over, so the work is
divided by content. Each ``length``-byte window is routed by the smallest hash of the short strings
inside it: equal windows always share that key. Only windows whose key occurs in several documents
can repeat; the passages they form are sent to the key's shard. A shard sorts its passages into a
suffix array (Larsson-Sadakane), reads off common prefixes (Kasai), and so finds, for each repeated
window, the smallest document holding it. Shards too large for one array are cut up and their
sorted windows merged by binary search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faresight.llm.storage import documents
from faresight.llm.suffix_arrays import common_prefixes, suffix_array
from faresight.llm.text_arrays import mix, pieces, span_hashes, text_bytes

MATCH_BYTES = 50
#: Text handled together: a block of documents, or the passages of one suffix array.
BLOCK_BYTES = 6 << 20
ARRAY_BYTES = 4 << 20
_ROUTE_BYTES = 16
_NULL_ID = np.iinfo(np.int64).max
_BASE = 0x9E3779B97F4A7C15


def _runs(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one routing key: ``(key, first start, last start + 1)``.

    Every window of ``length`` bytes inside a text belongs to exactly one run.
    """
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return np.zeros(0, np.uint64), none, none
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).tobytes()
    words = np.ndarray((len(data),), "<u8", padded, 0, (1,)).copy()
    least = mix(words[: len(data) - 15] ^ (words[8 : len(data) - 7] * np.uint64(_BASE)))
    width, span = length - _ROUTE_BYTES + 1, 1
    while span < width:  # sliding minimum over ``width`` strings, by doubling
        step = min(span, width - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    inside = np.zeros(len(least) + 1, np.int64)
    whole = np.flatnonzero(np.diff(bounds) >= length)
    np.add.at(inside, bounds[whole], 1)
    np.add.at(inside, bounds[whole + 1] - length + 1, -1)
    inside = np.cumsum(inside[:-1]) > 0
    edge = np.ones(len(least), bool)
    edge[1:] = (least[1:] != least[:-1]) | (inside[1:] != inside[:-1])
    edge[bounds[whole]] = True
    starts = np.flatnonzero(edge)
    stops = np.append(starts[1:], len(least))
    real = inside[starts]
    return mix(least[starts[real]]), starts[real], stops[real]


def _block_runs(table: pa.Table, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Per piece of a block: ``(bytes, offset in the block, document ids, key, start, stop)``."""
    data, bounds = text_bytes(table.column("text"))
    ids = table.column("doc_id").fill_null(_NULL_ID).to_numpy()
    for i, j in pieces(bounds):
        part, own = data[bounds[i] : bounds[j]], bounds[i : j + 1] - bounds[i]
        key, start, stop = _runs(part, own, length)
        yield part, bounds[i], ids[i + np.searchsorted(own, start, side="right") - 1], key, start, stop


def _in_order(table: pa.Table) -> pa.Table:
    """A block's documents in an order that every pass over them reproduces."""
    return table.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _split(values: np.ndarray, shard: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Indexes of ``values`` by shard."""
    order = np.argsort(shard, kind="stable")
    cuts = np.flatnonzero(np.diff(shard[order])) + 1
    for part in np.split(order, cuts) if len(order) else ():
        yield int(shard[part[0]]), part


def _shard(key: np.ndarray, shards: int) -> np.ndarray:
    return ((key >> np.uint64(32)) % np.uint64(shards)).astype(np.int64)


def _keys(table: pa.Table, length: int, shards: int) -> pa.Table:
    """The routing keys of one block, by shard; ``often``: keys that several of its documents hold."""
    block = table.column("block")[0].as_py()
    found = [(key, ids) for _, _, ids, key, _, _ in _block_runs(_in_order(table), length)]
    key, ids = (np.concatenate([f[k] for f in found]) for k in (0, 1))
    order = np.argsort(key)
    key, ids = key[order], ids[order]
    heads = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.zeros(0, np.int64)
    rows = []
    if len(key):
        often = np.minimum.reduceat(ids, heads) != np.maximum.reduceat(ids, heads)
        key = key[heads]
        for shard, part in _split(key, _shard(key, shards)):
            low = key[part].astype(np.uint32)
            rows.append((shard, block, low[~often[part]].tobytes(), low[often[part]].tobytes()))
    return pa.Table.from_arrays(
        [pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.int64(), pa.int64(), pa.binary(), pa.binary()))],
        ["shard", "block", "once", "often"],
    )


def _repeated(table: pa.Table) -> pa.Table:
    """Of one shard's keys, those that several documents hold, returned to each block."""
    once = [np.frombuffer(x, np.uint32) for x in table.column("once").to_pylist()]
    often = [np.frombuffer(x, np.uint32) for x in table.column("often").to_pylist()]
    every = np.sort(np.concatenate(once + often + often))
    repeated = np.unique(every[1:][every[1:] == every[:-1]])
    keys = []
    for a, b in zip(once, often, strict=True):
        own = np.concatenate([a, b])
        at = np.minimum(np.searchsorted(repeated, own), max(len(repeated) - 1, 0))
        keys.append(own[repeated[at] == own].tobytes() if len(repeated) else b"")
    return pa.Table.from_arrays(
        [table.column("shard").combine_chunks(), table.column("block").combine_chunks(), pa.array(keys, pa.binary())],
        ["shard", "block", "keys"],
    )


def _cut(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The spans of ``data``, one after the other."""
    before = np.cumsum(size) - size
    return data[np.repeat(start - before, size) + np.arange(size.sum())]


def _spans(rows: list[tuple], names: list[str]) -> pa.Table:
    """Rows of numbers and packed arrays as an Arrow table."""
    kinds = [pa.int64() if n in ("shard", "block") else pa.binary() for n in names]
    return pa.Table.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(kinds)], names)


def _packed(table: pa.Table, column: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(x or b"" for x in table.column(column).to_pylist()), kind)


def _passages(texts: pa.Table, keys: pa.Table, length: int, shards: int) -> pa.Table:
    """The passages of one block that may repeat, by shard.

    Of equal passages only those in the smallest document are sent on. The others are repeats
    already: they go to a shard of the block's own, without their bytes.
    """
    names = ["shard", "block", "ids", "at", "size", "bytes"]
    if not len(texts) or not len(keys):
        return _spans([], names)
    block = texts.column("block")[0].as_py()
    lists = zip(keys.column("shard").to_pylist(), keys.column("keys").to_pylist(), strict=True)
    wanted = np.sort(
        np.concatenate([np.frombuffer(k, np.uint32).astype(np.uint64) | np.uint64(s << 32) for s, k in lists])
    )
    found = []
    for data, offset, ids, key, start, stop in _block_runs(_in_order(texts), length) if len(wanted) else ():
        shard = _shard(key, shards)
        own = (key & np.uint64(0xFFFFFFFF)) | (shard.astype(np.uint64) << np.uint64(32))
        hit = np.flatnonzero(wanted[np.minimum(np.searchsorted(wanted, own), len(wanted) - 1)] == own)
        if len(hit):
            start, size = start[hit], stop[hit] - start[hit] + length - 1
            content = span_hashes(data, start, size)
            found.append((content, ids[hit], offset + start, size, shard[hit], _cut(data, start, size)))
    if not found:
        return _spans([], names)
    content, ids, at, size, shard, data = (np.concatenate(x) for x in zip(*found, strict=True))
    later = ids > _least_by(content, ids)
    gone, left = np.flatnonzero(later), np.flatnonzero(~later)
    rows = [(-1 - block, block, b"", at[gone].tobytes(), size[gone].tobytes(), b"")] if len(gone) else []
    start = np.cumsum(size) - size
    for s, part in _split(left, shard[left]):
        part = left[part]
        text = _cut(data, start[part], size[part])
        rows.append((s, block, ids[part].tobytes(), at[part].tobytes(), size[part].tobytes(), text.tobytes()))
    return _spans(rows, names)


def _least_by(group: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each entry, the smallest of ``values`` in its group."""
    _, member = np.unique(group, return_inverse=True)
    least = np.full(member.max() + 1, _NULL_ID)
    np.minimum.at(least, member, values)
    return least[member]


def _windows(data: np.ndarray, size: np.ndarray, ids: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """The equal windows of some passages, from their suffix array.

    Returns the windows' positions in ``data``, each one's class, and per class the position of one
    member and the smallest document. Classes are in lexicographic order.
    """
    order = suffix_array(data)
    prefix = common_prefixes(data, order)
    left = np.repeat(np.cumsum(size), size)[order] - order  # bytes up to the passage's end
    real = left >= length
    group = np.cumsum(prefix < length)[real]
    at = order[real]
    heads = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
    owner = np.repeat(ids, size)[at]
    return at, np.cumsum(np.concatenate([[0], group[1:] != group[:-1]])), at[heads], np.minimum.reduceat(owner, heads)


def _strings(data: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    return np.ndarray((len(data) - length + 1,), f"S{length}", data.tobytes(), 0, (1,))[at]


def _judged(data: np.ndarray, size: np.ndarray, ids: np.ndarray, length: int, array_bytes: int) -> np.ndarray:
    """Which positions of some different passages start a window that a smaller document holds."""
    ends = np.cumsum(size)
    cuts = [0]
    while cuts[-1] < len(size):
        done = ends[cuts[-1] - 1] if cuts[-1] else 0
        cuts.append(max(cuts[-1] + 1, int(np.searchsorted(ends, done + array_bytes, side="right"))))
    arrays, merged, least = [], None, None
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        low = ends[a] - size[a]
        part = data[low : ends[b - 1]]
        at, group, member, smallest = _windows(part, size[a:b], ids[a:b], length)
        arrays.append((low, at, group, smallest, np.repeat(ids[a:b], size[a:b])[at]))
        if len(cuts) > 2:  # merge the sorted windows of this array into those of the others
            own = _strings(part, member, length)
            arrays[-1] += (own,)
            if merged is None:
                merged, least = own, smallest.copy()
                continue
            place = np.searchsorted(merged, own)
            old = merged[np.minimum(place, len(merged) - 1)] == own
            np.minimum.at(least, place[old], smallest[old])
            merged = np.insert(merged, place[~old], own[~old])
            least = np.insert(least, place[~old], smallest[~old])
    hit = np.zeros(len(data), bool)
    for low, at, group, smallest, owner, *own in arrays:
        if own:
            smallest = least[np.searchsorted(merged, own[0])]
        hit[low + at[smallest[group] < owner]] = True
    return hit


def _repeats(table: pa.Table, length: int, array_bytes: int) -> pa.Table:
    """The repeated spans among one shard's passages, returned to their blocks."""
    names = ["block", "at", "size"]
    if table.column("shard")[0].as_py() < 0:
        return table.select(names)
    ids, at, size = (_packed(table, c, np.int64) for c in ("ids", "at", "size"))
    data = _packed(table, "bytes", np.uint8)
    counts = [len(x) // 8 for x in table.column("ids").to_pylist()]
    block = np.repeat(table.column("block").to_numpy(), counts)
    start = np.cumsum(size) - size
    content = np.concatenate([span_hashes(data[start[i] : start[j - 1] + size[j - 1]], start[i:j] - start[i], size[i:j]) for i, j in pieces(np.append(start, len(data)))])
    _, first, member = np.unique(content, return_index=True, return_inverse=True)
    least = np.full(len(first), _NULL_ID)
    np.minimum.at(least, member, ids)
    later = ids > least[member]
    # Different passages are compared window by window.
    hit = _judged(_cut(data, start[first], size[first]), size[first], least, length, array_bytes)
    edge = np.flatnonzero(np.diff(np.concatenate([[0], hit.astype(np.int8), [0]])))
    begin, end = edge[::2], edge[1::2]
    ends = np.cumsum(size[first])
    # Runs of hit windows never span passages: a passage's last bytes start no window.
    passage = np.searchsorted(ends, begin, side="right")
    begin, end = begin - (ends - size[first])[passage], end - (ends - size[first])[passage]
    # Every passage that has the content and lies in its smallest document gets the runs.
    own = np.flatnonzero(~later)
    own = own[np.argsort(member[own], kind="stable")]
    low, high = np.searchsorted(member[own], passage), np.searchsorted(member[own], passage, side="right")
    run = np.repeat(np.arange(len(passage)), high - low)
    to = own[np.arange(len(run)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + low[run]]
    at = np.concatenate([at[later], at[to] + begin[run]])
    size = np.concatenate([size[later], end[run] - begin[run] + length - 1])
    block = np.concatenate([block[later], block[to]])
    return _spans([(b, at[p].tobytes(), size[p].tobytes()) for b, p in _split(block, block)], names)


def _kept(texts: pa.Table, spans: pa.Table) -> pa.Table:
    """The documents of one block without their repeated spans."""
    ids = pa.array([], pa.int64())
    n_bytes, n_removed, n_spans, kept = [], [], [], []
    if len(texts):
        texts = _in_order(texts)
        ids = texts.column("doc_id").combine_chunks()
        data, bounds = text_bytes(texts.column("text"))
        at, size = (_packed(spans, c, np.int64) if len(spans) else np.zeros(0, np.int64) for c in ("at", "size"))
        change = np.bincount(at, minlength=len(data) + 1) - np.bincount(at + size, minlength=len(data) + 1)
        removed = np.cumsum(change[: len(data)]) > 0
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            own = removed[a:b]
            n_bytes.append(b - a)
            n_removed.append(np.count_nonzero(own))
            n_spans.append(np.count_nonzero(own[1:] & ~own[:-1]) + int(b > a and own[0]))
            kept.append(data[a:b][~own].tobytes() if n_removed[-1] else data[a:b].tobytes())
    return pa.Table.from_arrays(
        [ids, *(pa.array(x, pa.int64()) for x in (n_bytes, n_removed, n_spans)), pa.array(kept, pa.binary())],
        ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
    )


def without_repeats(
    docs: DataFrame, length: int = MATCH_BYTES, block_bytes: int = BLOCK_BYTES, array_bytes: int = ARRAY_BYTES
) -> DataFrame:
    """``docs(doc_id, text)`` without the strings that smaller documents hold.

    Texts are UTF-8 bytes. Every byte covered by a ``length``-byte string that also starts in a
    document with a smaller ``doc_id`` is removed; matches never cross documents, and all strings
    are judged on the input. Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal
    removed runs) and ``kept`` (the remaining bytes, which may split a character).

    NULL texts are empty. Rows that share a ``doc_id`` never remove from each other, and a NULL
    ``doc_id`` comes after all others. An empty table gives an empty result.

    ``length`` must be at least 16. Parallelism follows the data: one block of documents for every
    ``block_bytes`` of text and four shards of passages for each, and suffix arrays over ``array_bytes`` of passages at a time.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = 1 + 4 * total // block_bytes
    blocks = docs.select(
        F.pmod(F.xxhash64(F.col("doc_id").cast("long"), F.lit(7)), F.lit(1 + total // block_bytes)).alias("block"),
        F.col("doc_id").cast("long").alias("doc_id"),
        "text",
    )

    def block_keys(texts: pa.Table) -> pa.Table:
        return _keys(texts, length, shards)

    def block_passages(texts: pa.Table, keys: pa.Table) -> pa.Table:
        return _passages(texts, keys, length, shards)

    def shard_repeats(passages: pa.Table) -> pa.Table:
        return _repeats(passages, length, array_bytes)

    keys = (
        blocks.groupBy("block")
        .applyInArrow(block_keys, "shard long, block long, once binary, often binary")
        .groupBy("shard")
        .applyInArrow(_repeated, "shard long, block long, keys binary")
    )
    spans = (
        blocks.groupBy("block")
        .cogroup(keys.groupBy("block"))
        .applyInArrow(
            block_passages, "shard long, block long, ids binary, at binary, size binary, bytes binary"
        )
        .groupBy("shard")
        .applyInArrow(shard_repeats, "block long, at binary, size binary")
    )
    return (
        blocks.groupBy("block")
        .cogroup(spans.groupBy("block"))
        .applyInArrow(_kept, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document when strings of 50 bytes seen in earlier ones are removed."""
    kept = without_repeats(documents(spark, data_dir))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
