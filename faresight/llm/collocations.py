"""Collocations: phrases whose words stand together far more often than chance would have it.

Frequent phrases are found by partitioning. A phrase that occurs ``support`` times in all must occur
``support / SHARDS`` times in one of the shards, so each shard is mined at that lowered support. Only
phrases frequent in some shard, and often enough there to reach ``support`` with what the other
shards may hold unseen, are counted exactly in the whole corpus. Longer phrases are mined after pairs
of words: a phrase can only be frequent if all its pairs are.

A shard is a share of the scan's tasks, not one task, so that its support stays as it is when the
corpus grows. What the shards found travels to the tasks as a bit table of fixed size. It may let a
rare phrase pass by chance, which the exact count then removes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faresight.llm.storage import documents, stored
from faresight.llm.text_arrays import mix, pieces, span_hashes, text_bytes, word_spans
from faresight.operators.relational import bounded_broadcast

SUPPORT = 100
LONGEST = 5
TOP = 2000
#: A power of two, as phrase keys carry the shard in their lowest bits.
SHARDS = 4
TABLE_BITS = 26
#: Different phrases that a task counts before it hands them on.
COUNTED = 4 << 20
NO_LANGUAGE = "und"

#: Bytes that end a piece of text; no phrase goes across one.
BREAKS = np.zeros(256, bool)
BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_BETWEEN = BREAKS.copy()
_BETWEEN[[0x20, 0x09]] = True


class _Words:
    """The words of some texts, with a key for each phrase by its first word and its length."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, language: np.ndarray) -> None:
        self.data, self.starts, self.stops, first = word_spans(data, bounds, _BETWEEN)
        self.text = np.repeat(np.arange(len(bounds) - 1), np.diff(first))
        if len(self.starts):
            self._piece = np.cumsum(BREAKS[self.data])[self.starts] + self.text
            self._words = span_hashes(self.data, self.starts, self.stops - self.starts)
            self._language = language[self.text]

    def phrases(self, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """``(size, keys, whole)`` by size; ``whole`` is false where a phrase would cross a break."""
        if not len(self.starts):
            return
        keys = mix(self._words + mix(self._language))
        for size in range(1, longest + 1):
            if size > 1:
                keys = mix(keys[:-1] * np.uint64(3) + self._words[size - 1 :])
            yield size, keys, self._piece[size - 1 :] == self._piece[: len(keys)]

    def phrase(self, at: int, size: int) -> bytes:
        return b" ".join(self.data[self.starts[at] : self.stops[at + size - 1]].tobytes().split())


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[_Words, pa.Array]]:
    for batch in batches:
        data, bounds = text_bytes(batch.column("text"))
        coded = batch.column("lang").dictionary_encode()
        names, ends = text_bytes(coded.dictionary)
        known = span_hashes(np.append(names, np.uint8(0)), ends[:-1], np.diff(ends))
        language = known[coded.indices.to_numpy()]
        for i, j in pieces(bounds):
            yield _Words(data[bounds[i] : bounds[j]], bounds[i : j + 1] - bounds[i], language[i:j]), batch.column("lang").slice(i, j - i)


def _in_table(keys: np.ndarray, table: np.ndarray) -> np.ndarray:
    bit = keys >> np.uint64(64 - TABLE_BITS)
    return (table[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1) > 0


def _mined(batches: Iterator[pa.RecordBatch], pairs=None) -> Iterator[pa.RecordBatch]:
    """Keys, with the shard in their lowest bits, and counts of a task's phrases.

    Without ``pairs`` these are words and pairs, with it all longer phrases made of such pairs.
    """
    shard = np.uint64(TaskContext.get().partitionId() % SHARDS)
    keys, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    waiting: list[np.ndarray] = []

    def merged() -> tuple[np.ndarray, np.ndarray]:
        new, n = np.unique(np.concatenate(waiting) if waiting else keys[:0], return_counts=True)
        both = np.concatenate([keys, new])
        order = np.argsort(both, kind="stable")
        both = both[order]
        first = np.flatnonzero(np.concatenate([[True], both[1:] != both[:-1]])[: len(both)])
        return both[first], np.add.reduceat(np.concatenate([counts, n])[order], first) if len(first) else counts[:0]

    def rows() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array((keys & ~np.uint64(SHARDS - 1) | shard).view(np.int64)), pa.array(counts)], ["key", "n"])

    for words, _ in _texts(batches):
        good = None
        for size, found, whole in words.phrases(2 if pairs is None else LONGEST):
            if pairs is None:
                waiting.append(found[whole])
            elif size == 2:
                good = pair = whole & _in_table(found, pairs.value)
            elif size > 2:
                good = good[:-1] & pair[size - 2 :]
                waiting.append(found[good])
        if sum(map(len, waiting)) > COUNTED:
            keys, counts = merged()
            waiting = []
            if len(keys) > COUNTED:
                yield rows()
                keys, counts = keys[:0], counts[:0]
    keys, counts = merged()
    yield rows()


def _counted(batches: Iterator[pa.RecordBatch], likely) -> Iterator[pa.RecordBatch]:
    """``(lang, phrase, n)`` for a task's phrases that are ``likely``; the empty phrase counts all words."""
    keys, counts, place = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    phrases: list[bytes] = []
    languages: list[str] = []
    total: dict[str, int] = {}

    def rows() -> pa.RecordBatch:
        n = np.zeros(len(phrases), np.int64)
        n[place] = counts
        lang = pa.array([*languages, *total], pa.string())
        phrase = pa.array([*phrases, *[b""] * len(total)], pa.binary()).cast(pa.string())
        return pa.RecordBatch.from_arrays([lang, phrase, pa.array([*n, *total.values()], pa.int64())], ["lang", "phrase", "n"])

    for words, lang in _texts(batches):
        names = lang.to_pylist()
        for text, n in enumerate(np.bincount(words.text, minlength=len(names)).tolist()):
            total[names[text]] = total.get(names[text], 0) + n
        for size, found, whole in words.phrases(LONGEST):
            at = np.flatnonzero(whole & _in_table(found, likely.value))
            new, first, n = np.unique(found[at], return_index=True, return_counts=True)
            where = np.searchsorted(keys, new)
            old = where < len(keys)
            old[old] = keys[where[old]] == new[old]
            counts[where[old]] += n[old]
            for k in at[first[~old]].tolist():
                phrases.append(words.phrase(k, size))
                languages.append(names[words.text[k]])
            added = np.arange(len(phrases) - np.count_nonzero(~old), len(phrases))
            keys, counts, place = (
                np.insert(a, where[~old], b) for a, b in ((keys, new[~old]), (counts, n[~old]), (place, added))
            )
        if len(phrases) > COUNTED // 4:
            yield rows()
            keys, counts, place, phrases, languages, total = keys[:0], counts[:0], place[:0], [], [], {}
    yield rows()


def _bit_table(keys: DataFrame) -> np.ndarray:
    """A table of ``2 ** TABLE_BITS`` bits, set where a key begins with that number."""
    bit = F.shiftrightunsigned("key", 64 - TABLE_BITS)
    words = keys.select(bit.alias("bit")).groupBy(F.expr("bit div 64").alias("word")).agg(F.expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("bits"))
    found = words.toArrow()  # at most 2 ** (TABLE_BITS - 6) rows
    table = np.zeros(1 << (TABLE_BITS - 6), np.uint64)
    table[found.column("word").to_numpy()] = found.column("bits").to_numpy().view(np.uint64)
    return table


def _partial_counts(texts: DataFrame, likely) -> DataFrame:
    """``(lang, phrase, n)``: how often each part of ``texts(lang, text)`` holds each ``likely`` phrase.

    There is one part per task slot at most. Nearly every part holds the common phrases, and a larger corpus
    has more of those, so with parts of fixed size the rows would grow with the square of the corpus.
    """
    slots = texts.sparkSession.sparkContext.defaultParallelism
    return texts.coalesce(slots).mapInArrow(partial(_counted, likely=likely), "lang string, phrase string, n long")


def frequent_phrases(docs: DataFrame, support: int = SUPPORT) -> tuple[DataFrame, DataFrame]:
    """``(lang, phrase, n)`` of all phrases found ``support`` times, and ``(lang, words)`` of each language."""
    texts = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text")
    context = docs.sparkSession.sparkContext

    def locally_frequent(pairs=None) -> DataFrame:
        mined = texts.mapInArrow(partial(_mined, pairs=pairs), "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
        unseen = (support - 1) // SHARDS  # the most that a shard can hold of a phrase not frequent there
        above = mined.where(F.col("n") > unseen).select(F.expr(f"key & ~{SHARDS - 1}L").alias("key"), (F.col("n") - unseen).alias("n"))
        above = above.groupBy("key").agg(F.sum("n").alias("n"))
        return stored(above.where(F.col("n") >= support - unseen * SHARDS).select("key"), "collocations")

    short = locally_frequent()
    pairs = context.broadcast(_bit_table(short))
    likely = context.broadcast(_bit_table(short.union(locally_frequent(pairs))))
    counted = _partial_counts(texts, likely).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    found = stored(counted.where((F.col("n") >= support) | (F.col("phrase") == "")), "collocations")
    return found.where("phrase <> ''"), found.where("phrase = ''").select("lang", F.col("n").alias("words"))


def _joined(words: Column) -> Column:
    return F.array_join(words, " ")


def collocations(docs: DataFrame, support: int = SUPPORT, top: int = TOP) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: each language's ``top`` phrases of 2 to 5 words.

    Texts are lower-cased (A-Z) and cut at ``.,;:!?`` and line ends; no phrase goes across a cut. A phrase
    found ``a`` times is cut in two where its parts, found ``l`` and ``r`` times among the language's ``n``
    words, explain it best; ``score`` says, in thousandths, how many times more often than by
    chance they meet. Phrases that only ever occur inside a longer frequent one are left out.

    ``docs(text, lang)`` may hold NULLs: such a text has no words, such a language is ``und``. Repeated
    rows count each time. Ties in score go to the more frequent phrase, then to the first in byte
    order. An empty table gives an empty result.
    """
    found, totals = frequent_phrases(docs, support)
    words = found.select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("words")).where("size(words) > 1")
    first = F.expr("sequence(1, size(words) - 1)")
    cuts = words.select("*", F.explode(first).alias("cut"))
    cuts = cuts.select(
        "lang", "phrase", "a", "cut",
        _joined(F.expr("slice(words, 1, cut)")).alias("left"),
        _joined(F.expr("slice(words, cut + 1, size(words))")).alias("right"),
    )
    known = bounded_broadcast(found, 500_000)
    scored = cuts.join(known.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
    scored = scored.join(known.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    scored = scored.join(bounded_broadcast(totals.withColumnRenamed("words", "n")), "lang")
    # Decimals of 38 digits hold these products exactly; 64 bits would not.
    score = F.expr("(1000 * CAST(a AS DECIMAL(16)) * CAST(n AS DECIMAL(18))) div (CAST(l AS DECIMAL(18)) * CAST(r AS DECIMAL(18)))")
    best = scored.groupBy("lang", "phrase").agg(F.min(F.struct(score.alias("score"), "cut", "a", "l", "r", "n")).alias("best"))

    sizes = F.expr("sequence(2, size(words) - 1)")
    inner = words.where("size(words) > 2").select("lang", "words", "a", F.explode(sizes).alias("size"))
    inner = inner.select("lang", "words", "a", "size", F.explode(F.expr("sequence(1, size(words) - size + 1)")).alias("at"))
    inner = inner.select("lang", _joined(F.expr("slice(words, at, size)")).alias("phrase"), F.col("a").alias("longer"))
    inner = inner.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = best.join(inner, ["lang", "phrase"], "left").where("longer IS NULL OR longer < best.a").select("lang", "phrase", "best.*")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of every language of the corpus."""
    return collocations(documents(spark, data_dir))
