"""Near-duplicate documents: MinHash bands, sequential Bayesian pruning, exact confirmation.

Documents are sets of word shingles. Signatures of many hash minima are cut into bands; documents
that share a band are candidates. A candidate pair's signatures are compared batch by batch, and
the pair is dropped as soon as the posterior probability that its similarity reaches the threshold
falls below the chosen miss probability. Pairs that survive are confirmed on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import ceil, comb, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faresight.llm.components import connected_components
from faresight.llm.storage import documents, stored
from faresight.llm.text_arrays import mix, pieces, powers, shingle_hashes, text_bytes, word_hashes

SHINGLE_WORDS = 5
#: Hash minima in a band.
BAND_ROWS = 5
#: Hash minima compared before each look at the posterior.
BATCH = 20
MISS_PROBABILITY = 1e-6
#: Shingles are counted in a table of this many bits to tell rare ones from common ones.
CELL_BITS = 18


def band_count(threshold: float, miss: float) -> int:
    """Bands needed for a pair at the threshold to share none with probability ``miss`` at most."""
    apart = 1 - threshold**BAND_ROWS
    return max(1, ceil(log(miss) / log(apart))) if apart else 1


_HASHES = BAND_ROWS * band_count(0.85, MISS_PROBABILITY)


def _signatures(batches: Iterator[pa.RecordBatch], size: int, hashes: int) -> Iterator[pa.RecordBatch]:
    seeds = mix(powers(0xD1342543DE82EF95, hashes + 1)[1:])
    xor, factor = (seeds >> np.uint64(32)).astype(np.uint32), seeds.astype(np.uint32) | np.uint32(1)
    for batch in batches:
        data, bounds = text_bytes(batch.column("text"))
        for i, j in pieces(bounds):
            part = data[bounds[i] : bounds[j]]
            shingles, first = shingle_hashes(*word_hashes(part, bounds[i : j + 1] - bounds[i]), size)
            counts, sums, folds = (np.zeros(j - i, np.int64) for _ in range(3))
            for k in range(j - i):
                own = np.sort(shingles[first[k] : first[k + 1]])
                own = own[np.concatenate([[True], own[1:] != own[:-1]])] if len(own) else own
                counts[k] = len(own)
                sums[k] = own.sum(dtype=np.uint64).view(np.int64)
                folds[k] = np.bitwise_xor.reduce(mix(own)).view(np.int64) if len(own) else 0
            full = np.flatnonzero(counts)
            minima = np.zeros((len(full), hashes), np.uint32)
            if len(full):
                low, at = (shingles >> np.uint64(20)).astype(np.uint32), first[full]
                for h in range(hashes):
                    minima[:, h] = np.minimum.reduceat((low ^ xor[h]) * factor[h], at)
            signature: list[bytes | None] = [None] * (j - i)
            for row, k in enumerate(full):
                signature[k] = minima[row].tobytes()
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(i, j - i).cast(pa.int64()),
                    pa.array(counts),
                    pa.array(sums),
                    pa.array(folds),
                    pa.array(signature, pa.binary()),
                ],
                ["doc_id", "n_shingles", "set_sum", "set_fold", "signature"],
            )


def shingle_signatures(docs: DataFrame, size: int = SHINGLE_WORDS, hashes: int = _HASHES) -> DataFrame:
    """Per document: distinct shingles, a 128-bit fingerprint of the set, and its hash minima."""
    return docs.select("doc_id", "text").mapInArrow(
        partial(_signatures, size=size, hashes=hashes),
        "doc_id long, n_shingles long, set_sum long, set_fold long, signature binary",
    )


def least_matches(threshold: float, miss: float, hashes: int = _HASHES, batch: int = BATCH) -> dict[int, int]:
    """Equal minima a pair needs after each batch to stay a candidate.

    With a uniform prior, ``m`` equal minima of ``n`` give the similarity a Beta(m + 1, n - m + 1)
    posterior; its mass above ``threshold`` is the chance of at most ``m`` successes in ``n + 1``
    trials of that probability.
    """
    needed = {}
    for n in range(batch, hashes + 1, batch):
        mass, m = 0.0, -1
        while mass < miss:
            m += 1
            mass += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        needed[n] = m
    return needed


def _plausible(batches: Iterator[pa.RecordBatch], needed: dict[int, int], hashes: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        left, right = (
            np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint32).reshape(-1, hashes) for c in ("sa", "sb")
        )
        alive, equal, done = np.arange(len(left)), np.zeros(len(left), np.int64), 0
        for n, least in needed.items():
            equal[alive] += (left[alive, done:n] == right[alive, done:n]).sum(axis=1)
            alive, done = alive[equal[alive] >= least], n
        kept = pa.array(alive)
        yield pa.RecordBatch.from_arrays(
            [batch.column("a").take(kept), batch.column("b").take(kept), pa.array(equal[alive])], ["a", "b", "equal"]
        )


def _confirmed(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        linked = []
        for x, y in zip(_shingle_sets(batch.column("ta"), size), _shingle_sets(batch.column("tb"), size), strict=True):
            both = np.concatenate([x, y])
            both.sort()
            shared = int(np.count_nonzero(both[1:] == both[:-1]))
            linked.append(100 * shared >= percent * (len(both) - shared))
        kept = pa.array(np.flatnonzero(linked))
        yield pa.RecordBatch.from_arrays([batch.column("a").take(kept), batch.column("b").take(kept)], ["a", "b"])


def _shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text."""
    data, bounds = text_bytes(column)
    for i, j in pieces(bounds):
        part = data[bounds[i] : bounds[j]]
        shingles, first = shingle_hashes(*word_hashes(part, bounds[i : j + 1] - bounds[i]), size)
        for k in range(j - i):
            yield np.unique(shingles[first[k] : first[k + 1]])


def _cells(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def _cell_counts(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << CELL_BITS, np.int64)
    for batch in batches:
        for own in _shingle_sets(batch.column("text"), size):
            np.add.at(counts, _cells(own), 1)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["cell", "n"])


def _rarest(batches: Iterator[pa.RecordBatch], size: int, percent: int, counts) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths, rare = [], []
        for own in _shingle_sets(batch.column("text"), size):
            order = np.lexsort((own, counts.value[_cells(own)]))
            rare.append(own[order[: len(own) + percent * len(own) // -100 + 1]].view(np.int64))
            lengths.append(len(own))
        ends = np.cumsum([0, *map(len, rare)]).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("id"),
                batch.column("root"),
                pa.array(lengths, pa.int64()),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int64), *rare]))),
            ],
            ["id", "root", "size", "rare"],
        )


def rare_shingles(texts: DataFrame, percent: int, size: int = SHINGLE_WORDS) -> DataFrame:
    """``(id, root, size, place, key)``: the rarest shingles of every row of ``texts(id, root, text)``, from 0 on.

    Two sets that share ``percent`` % of their union share one of the shingles listed here, whichever order
    all shingles are ranked in, as long as it is the same for all. Ranking them by how many texts hold them,
    counted in a table of fixed size, keeps passages that many texts share out of the lists.
    """
    counted = texts.select("text").mapInArrow(partial(_cell_counts, size=size), "cell long, n long")
    found = counted.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()  # at most 2 ** CELL_BITS rows
    counts = np.zeros(1 << CELL_BITS, np.int64)
    counts[found.column("cell").to_numpy()] = found.column("n").to_numpy()
    shared = texts.sparkSession.sparkContext.broadcast(counts)
    listed = texts.select("id", "root", "text").mapInArrow(
        partial(_rarest, size=size, percent=percent, counts=shared), "id long, root long, size long, rare array<long>"
    )
    return listed.select("id", "root", "size", F.posexplode("rare").alias("place", "key"))


def near_duplicates(
    docs: DataFrame, percent: int = 85, size: int = SHINGLE_WORDS, miss: float = MISS_PROBABILITY
) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``docs(doc_id, text)``.

    Two documents are linked when their shingle sets share at least ``percent`` % of their union;
    ``component_id`` is the smallest ``doc_id`` that links reach, and ``kept`` marks that document.
    Words are runs without ASCII white space, A-Z lower-cased. A text of fewer than ``size`` words
    is one shingle; a NULL, empty or blank text has none and is linked with nothing. A ``doc_id``
    on several rows gives as many rows. An empty table gives an empty result.

    Documents with equal sets are merged first. The others are compared in rounds that never list
    all pairs of a group: first each document with one document of each band group, then, only
    where a group still spans several components, documents of different components that share one of
    their rarest shingles, as all similar ones do. Links inside a component change nothing, so none
    that matters is left out.
    """
    n_bands = band_count(percent / 100, miss)
    hashes = n_bands * BAND_ROWS
    sets = stored(shingle_signatures(docs, size, hashes), "minhash")
    full = sets.where("n_shingles > 0")
    same = ["n_shingles", "set_sum", "set_fold"]
    distinct = full.groupBy(*same).agg(F.min("doc_id").alias("first_id"))
    heads = stored(
        full.join(distinct, same).where("doc_id = first_id").select(F.col("doc_id").alias("id"), "signature").dropDuplicates(["id"]),
        "minhash",
    )
    width = 4 * BAND_ROWS
    bands = F.transform(
        F.sequence(F.lit(0), F.lit(n_bands - 1)),
        lambda i: F.xxhash64(i, F.substring(F.col("signature"), i * width + 1, F.lit(width))),
    )
    banded = heads.select("id", F.explode(bands).alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("n"), F.min("id").alias("lead")).where("n > 1")
    groups = stored(banded.join(shared.select("band", "lead"), "band"), "minhash")
    texts = stored(
        docs.select(F.col("doc_id").alias("id"), "text")
        .join(groups.select("id").distinct(), "id", "left_semi")
        .dropDuplicates(["id"]),
        "minhash",
    )
    needed = least_matches(percent / 100, miss, hashes, BATCH)

    def plausible(pairs: DataFrame) -> DataFrame:
        left = heads.select(F.col("id").alias("a"), F.col("signature").alias("sa"))
        right = heads.select(F.col("id").alias("b"), F.col("signature").alias("sb"))
        return pairs.join(left, "a").join(right, "b").select("a", "b", "sa", "sb").mapInArrow(
            partial(_plausible, needed=needed, hashes=hashes), "a long, b long, equal long"
        )

    def confirmed(pairs: DataFrame) -> DataFrame:
        left = texts.select(F.col("id").alias("a"), F.col("text").alias("ta"))
        right = texts.select(F.col("id").alias("b"), F.col("text").alias("tb"))
        return pairs.join(left, "a").join(right, "b").select("a", "b", "ta", "tb").mapInArrow(
            partial(_confirmed, size=size, percent=percent), "a long, b long"
        )

    # Round 1: of the leads a document shares a band with, confirm the one most alike.
    stars = stored(
        plausible(groups.where("id <> lead").select(F.col("id").alias("a"), F.col("lead").alias("b")).distinct()),
        "minhash",
    )
    best = stars.groupBy("a").agg(F.max_by("b", F.struct("equal", -F.col("b"))).alias("b"))
    links = stored(confirmed(best), "minhash")
    tried = best

    # Further rounds: only pairs that could still join two components.
    for complete in (False, True):
        roots = connected_components(links)
        placed = groups.join(roots.withColumnRenamed("node", "id"), "id", "left").select(
            "band", "id", F.coalesce("component", "id").alias("root")
        )
        if complete:
            roots_of = placed.groupBy("band").agg((F.min("root") < F.max("root")).alias("split"))
            open_ids = placed.join(roots_of.where("split"), "band").select("id", "root").distinct()
            keys = stored(rare_shingles(texts.join(open_ids, "id"), percent, size), "minhash")
            per_root = keys.groupBy("key", "root").agg(F.count("*").alias("n"))
            split = per_root.groupBy("key").agg(F.count("*").alias("roots"), F.max_by("root", F.struct("n", "root")).alias("main"))
            split = stored(keys.join(split.where("roots > 1").drop("roots"), "key"), "minhash")
            outside = split.where("root <> main").select("key", F.col("id").alias("a"), F.col("root").alias("ra"), F.col("size").alias("na"), F.col("place").alias("ka"))
            inside = split.select(
                "key", F.col("id").alias("b"), F.col("root").alias("rb"), F.col("size").alias("nb"), F.col("place").alias("kb"),
                (F.col("root") != F.col("main")).alias("out"),
            )
            # From the first shingle they share on, enough must be left in both for the overlap they need.
            alike = (100 + percent) * F.least(F.expr("na - ka"), F.expr("nb - kb")) >= percent * (F.col("na") + F.col("nb"))
            pairs = outside.join(inside, "key").where("ra <> rb AND (NOT out OR a < b)").where(alike)
            pairs = pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
            pairs = plausible(pairs.join(tried, ["a", "b"], "left_anti")).select("a", "b")
        else:
            root = roots.select(F.col("node"), F.col("component"))
            pairs = (
                stars.join(tried, ["a", "b"], "left_anti")
                .join(root.select(F.col("node").alias("a"), F.col("component").alias("ra")), "a", "left")
                .join(root.select(F.col("node").alias("b"), F.col("component").alias("rb")), "b", "left")
                .where(F.coalesce("ra", "a") != F.coalesce("rb", "b"))
                .select("a", "b")
            )
        pairs = stored(pairs, "minhash")
        links = stored(links.union(confirmed(pairs)), "minhash")
        tried = tried.union(pairs)

    roots = connected_components(links)
    heads_of = distinct.join(roots.withColumnRenamed("node", "first_id"), "first_id", "left").select(
        *same, F.coalesce("component", "first_id").alias("component_id")
    )
    return sets.join(heads_of, same, "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("component_id", "doc_id").eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's near-duplicate group at 85 % shared five-word shingles."""
    return near_duplicates(documents(spark, data_dir))
