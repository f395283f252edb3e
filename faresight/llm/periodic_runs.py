"""Periodic runs of words: passages that repeat themselves over and over.

A run is a longest stretch in which words ``period`` places apart are equal, at least two periods
long. Short periods are found by comparing each text with itself at every short lag. Longer ones are
found scale by scale, for periods between ``s`` and ``2 s``: of the phrases of ``s / 2`` words that
start in a window, those with the smallest hash are chosen. A window and the window one period later
read the same inside a run, so they choose the same phrases, one period apart. Equal choices are
thus the seeds from which runs are extended in both directions.

Phrases that repeat inside themselves would give many seeds in one place. They lie in a run of a
shorter period, and longer runs that hold such a stretch show where it begins or ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faresight.llm.text_arrays import mix, pieces, text_bytes, word_hashes

#: Runs of fewer words are left alone.
LEAST_WORDS = 12
#: Periods below this are found by direct comparison at each lag.
FIRST_SCALE = 16
# Two primes below 2**31, so that products fit 64 bits, with a base for each.
_FIELDS = [(2147483647, 1103515245), (2147483629, 69069621)]

_powers: dict[int, np.ndarray] = {}


def _powers_mod(prime: int, base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo ``prime``; a worker keeps the longest run it made."""
    out = _powers.get(prime, np.ones(1, np.uint64))
    while len(out) < n:
        step = int(out[-1]) * base % prime
        out = np.concatenate([out, out * np.uint64(step) % np.uint64(prime)])
    _powers[prime] = out
    return out


class Spans:
    """Compares spans of a word sequence through prefix sums of two polynomial hashes."""

    def __init__(self, words: np.ndarray) -> None:
        self.words = words
        self._fields = []
        for prime, base in _FIELDS:
            p, power = np.uint64(prime), _powers_mod(prime, base, len(words) + 1)
            sums = np.zeros(len(words) + 1, np.uint64)
            np.cumsum(words % p * power[: len(words)] % p, out=sums[1:])
            self._fields.append((p, power, sums % p))

    def phrases(self, size: int) -> np.ndarray:
        """A 64-bit hash of the ``size`` words from each place on."""
        n = len(self.words) - size + 1
        out = np.zeros(n, np.uint64)
        for p, power, sums in self._fields:
            out = (out << np.uint64(31)) + (sums[size:] + p - sums[:n]) % p * power[n - 1 :: -1] % p
        return mix(out)

    def _same(self, at: np.ndarray, lag: np.ndarray, size: np.ndarray) -> np.ndarray:
        equal = np.ones(len(at), bool)
        for p, power, sums in self._fields:
            first = (sums[at + size] + p - sums[at]) % p * power[lag] % p
            equal &= first == (sums[at + lag + size] + p - sums[at + lag]) % p
        return equal

    def extend(self, at: np.ndarray, lag: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``[low, high)`` around each ``at`` where words equal those ``lag`` later; empty if none."""
        low, high = at.copy(), at.copy()
        last = len(self.words) - lag
        for step in 1 << np.arange(int(len(self.words)).bit_length())[::-1]:
            grown = np.flatnonzero(high + step <= last)
            grown = grown[self._same(high[grown], lag[grown], np.full(len(grown), step))]
            high[grown] += step
            grown = np.flatnonzero(low >= step)
            grown = grown[self._same(low[grown] - step, lag[grown], np.full(len(grown), step))]
            low[grown] -= step
        return np.where(high > at, low, at), high


def _window_least(values: np.ndarray, size: int) -> np.ndarray:
    """The least of every ``size`` neighbours."""
    reach = 1
    while 2 * reach <= size:
        values, reach = np.minimum(values[:-reach], values[reach:]), 2 * reach
    return np.minimum(values[: len(values) - size + reach], values[size - reach :]) if reach < size else values


def _minimizers(phrases: np.ndarray, window: int) -> np.ndarray:
    """Places whose phrase has the least hash of some full window of places."""
    if len(phrases) < window:
        return np.zeros(0, np.int64)
    least = _window_least(phrases, window)
    edge = np.zeros(window - 1, np.uint64)
    # The greatest of the least values of all windows that hold a place, by negation.
    around = ~_window_least(~np.concatenate([edge, least, edge]), window)
    return np.flatnonzero(around == phrases)


def _seeds(spans: Spans, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """``(places, lags)`` to extend, for all runs with a period from ``scale`` to twice that."""
    size = scale // 2
    phrases = spans.phrases(size)
    chosen = _minimizers(phrases, scale - size + 1)
    chosen = chosen[np.argsort(phrases[chosen], kind="stable")]
    key = phrases[chosen]
    group = np.concatenate([[0], np.cumsum(key[1:] != key[:-1])])
    if len(chosen) < 2:
        return chosen[:0], chosen[:0]
    gap = np.where(group[1:] == group[:-1], np.diff(chosen), 4 * scale)
    inner = np.full(group[-1] + 1, 4 * scale)  # the period of phrases that repeat inside themselves
    np.minimum.at(inner, group[1:][gap <= size // 2], gap[gap <= size // 2])
    periodic = inner[group] < 4 * scale
    places, lags = [chosen[:0]], [chosen[:0]]

    def add(at: np.ndarray, lag: np.ndarray) -> None:
        fits = (lag >= scale) & (lag < 2 * scale)
        places.append(at[fits])
        lags.append(lag[fits])

    single, own = chosen[~periodic], group[~periodic]
    for k in range(1, len(single)):
        near = (own[k:] == own[:-k]) & (single[k:] - single[:-k] < 2 * scale)
        if not near.any():
            break
        add(single[:-k][near], (single[k:] - single[:-k])[near])
    if periodic.any():
        heads = np.flatnonzero(periodic & (np.concatenate([[4 * scale], gap]) > size // 2))
        step = inner[group[heads]]
        low, high = spans.extend(chosen[heads], step)
        high += step
        order = np.lexsort((low, group[heads]))
        own, low, high, step, at = (a[order] for a in (group[heads], low, high, step, chosen[heads]))
        new = np.concatenate([[True], (own[1:] != own[:-1]) | (low[1:] != low[:-1])])
        own, low, high, step, at = (a[new] for a in (own, low, high, step, at))
        # Stretches of one phrase overlap by less than its period, so few of them are near.
        for k in range(1, min(len(own), 10)):
            both = np.flatnonzero(own[k:] == own[:-k])
            add(high[both] - 1, high[both + k] - high[both])
            add(low[both], low[both + k] - low[both])
            for a in both[low[both + k] <= high[both]]:
                b = a + k
                most = min(high[a] - low[a], high[b] - low[b], (high[b] - low[a]) // 2, 2 * scale - 1)
                lag = np.arange(scale + (at[b] - at[a] - scale) % step[a], most + 1, step[a])
                add(np.maximum(low[a], low[b] - lag), lag)
    return np.concatenate(places), np.concatenate(lags)


def find_runs(words: np.ndarray, first: np.ndarray, least: int = LEAST_WORDS) -> np.ndarray:
    """All runs of several texts as rows ``(text, start, length, period)`` in that order.

    Text ``i`` has the word hashes ``words[first[i]:first[i + 1]]``. ``period`` is the smallest one.
    """
    counts = np.diff(first)
    text = np.repeat(np.arange(len(counts)), counts + 1)
    place = np.arange(len(text)) - (first[:-1] + np.arange(len(counts)))[text]
    line = np.insert(words, first[1:], mix(~np.arange(len(counts), dtype=np.uint64)))  # ends equal nothing
    found = []

    def keep(low: np.ndarray, high: np.ndarray, lag: np.ndarray | int) -> None:
        length = high - low + lag
        long = (high > low) & (length >= np.maximum(least, 2 * lag))
        found.append(np.stack([text[low[long]], place[low[long]], length[long], np.broadcast_to(lag, low.shape)[long]], axis=1))

    for lag in range(1, min(FIRST_SCALE, len(line))):
        equal = np.zeros(len(line) - lag + 2, bool)
        equal[1:-1] = line[lag:] == line[:-lag]
        edges = np.flatnonzero(equal[1:] != equal[:-1])
        keep(edges[::2], edges[1::2], lag)
    scale, spans = FIRST_SCALE, None
    while len(counts) and 2 * scale <= counts.max():
        long = counts[text] >= 2 * scale
        if spans is None or 2 * np.count_nonzero(long) < len(long):
            line, text, place = line[long], text[long], place[long]
            spans = Spans(line)
        at, lag = _seeds(spans, scale)
        if len(at):
            low, high = spans.extend(at, lag)
            keep(low, high, lag)
        scale *= 2
    runs = np.concatenate([np.zeros((0, 4), np.int64), *found])
    runs = runs[np.lexsort((runs[:, 3], runs[:, 2], runs[:, 1], runs[:, 0]))]
    runs = runs[np.concatenate([[True], (runs[1:, :3] != runs[:-1, :3]).any(axis=1)])[: len(runs)]]
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _collapsed(text: bytes, runs: np.ndarray) -> bytes:
    words = text.split()  # bytes are split at ASCII white space
    if len(runs):
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        words = [words[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
    return b" ".join(words)


def _found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, bounds = text_bytes(batch.column("text"))
        for i, j in pieces(bounds):
            part, own = data[bounds[i] : bounds[j]], bounds[i : j + 1] - bounds[i]
            runs = find_runs(*word_hashes(part, own))
            first = np.searchsorted(runs[:, 0], np.arange(j - i + 1))
            raw = part.tobytes()
            texts = [_collapsed(raw[own[k] : own[k + 1]], runs[first[k] : first[k + 1], 1:]) for k in range(j - i)]
            fields = [pa.array(runs[:, c]) for c in (1, 2, 3)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(i, j - i).cast(pa.int64()),
                    pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.StructArray.from_arrays(fields, fields=list(_RUNS.value_type))),
                    pa.array(texts, pa.binary()).cast(pa.string()),
                ],
                ["doc_id", "runs", "collapsed"],
            )


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``(doc_id, runs, collapsed)`` for every row of ``docs(doc_id, text)``.

    Words are runs of characters other than ASCII white space, numbered from 0. ``runs`` is
    ``array<struct<start, length, period>>`` by start and period, with every run of at least
    :data:`LEAST_WORDS` words and two periods. ``collapsed`` is the text with one space between words
    and, of every run, only the first period. A NULL, empty or blank text has no runs and an empty
    ``collapsed``. Each row is judged by itself: repeated rows give repeated rows, a NULL ``doc_id``
    stays NULL, other columns are ignored and an empty table gives an empty result.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _found, "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    )


def run_report(docs: DataFrame) -> DataFrame:
    """Per row of ``docs(doc_id, text)``: number of runs, the longest one, and digests.

    ``start``, ``length``, ``period`` and ``exponent_milli`` (periods it holds, in thousandths) are
    those of the longest run, at equal length the first one; NULL without runs. ``runs_sha256`` is
    taken over a line ``start,length,period`` for each run, ``collapsed_sha256`` over the collapsed
    text of :func:`periodic_runs`, which also states how odd rows are treated.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("back"), (-r["period"]).alias("short"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    found = periodic_runs(docs).withColumn("longest", longest)
    found = found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest")["back"]).alias("start"),
        F.col("longest")["length"].alias("length"),
        (-F.col("longest")["short"]).alias("period"),
        F.sha2(F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
    exponent = F.expr("1000 * length div period").alias("exponent_milli")
    return found.select("doc_id", "n_runs", "start", "length", "period", exponent, "runs_sha256", "collapsed_sha256")
