"""Near-duplicate vectors by spherical-cap filters.

A filter is a direction; a vector belongs to every filter whose direction it leans towards by more
than a threshold, and close vectors lean towards the same ones. The directions form a product code:
the (randomly rotated) space is cut into blocks with a small codebook each, and a direction is one
codeword per block. Sorting the blocks' scores finds all exceeding directions of a vector without
looking at the others. Vectors that meet in a filter are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faresight.llm.components import connected_components
from faresight.llm.storage import stored
from faresight.sources.tables import read_table

LEAST_COSINE = 0.98
#: Independent rotations, and the filters a vector meets on average in each.
ROTATIONS, FILTERS_EACH = 3, 12
#: Unrelated vectors that share a filter on average.
CROWD = 16
#: Vectors compared with each other in one task; a larger filter is cut into pairs of such groups.
GROUP_ROWS = 1024
SEED = 29


def exceeded_by(first: np.ndarray, second: np.ndarray, share: float) -> float:
    """The score that a ``share`` of all sums of two half scores of one row exceed.

    Found by bisection, counting sums in the sorted half scores; the sums, which grow with the
    square of the codebooks, are never listed.
    """
    first, second = np.sort(first, axis=1), np.sort(second, axis=1)
    wanted = share * first.size * second.shape[1]
    low, high = first.min() + second.min(), first.max() + second.max()
    for _ in range(40):
        middle = (low + high) / 2
        upto = sum(int(np.searchsorted(b, middle - a, side="right").sum()) for a, b in zip(first, second, strict=True))
        low, high = (middle, high) if first.size * second.shape[1] - upto > wanted else (low, middle)
    return float(high)


@dataclass(frozen=True)
class ProductCode:
    """Rotations of the space, codebooks for its two halves, and the score a filter asks for."""

    rotations: np.ndarray
    books: np.ndarray
    threshold: float

    @classmethod
    def fit(cls, dimension: int, rows: int, seed: int = SEED) -> ProductCode:
        """A code whose filters hold about ``CROWD`` of ``rows`` unrelated vectors."""
        random = np.random.default_rng(seed)
        share = min(0.05, CROWD / max(rows, 1))
        words = ceil((FILTERS_EACH / share) ** 0.5)
        half = max(1, ceil(dimension / 2))
        rotations = np.stack([np.linalg.qr(random.normal(size=(2 * half, 2 * half)))[0] for _ in range(ROTATIONS)])
        books = random.normal(size=(ROTATIONS, 2, words, half))
        books /= np.linalg.norm(books, axis=-1, keepdims=True)
        probe = random.normal(size=(400, 2 * half))
        probe /= np.linalg.norm(probe, axis=1, keepdims=True)
        first, second = (probe[:, k * half : (k + 1) * half] @ books[0, k].T for k in (0, 1))
        return cls(rotations, books, exceeded_by(first, second, share))

    @property
    def count(self) -> int:
        """How many filters there are."""
        return len(self.rotations) * self.books.shape[2] ** 2

    def filters(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(vector number, filter)`` for all filters that each unit vector exceeds.

        A vector that exceeds none in a rotation gets the one it leans towards most.
        """
        half, words = self.books.shape[3], self.books.shape[2]
        padded = np.zeros((len(vectors), 2 * half))
        padded[:, : vectors.shape[1]] = vectors
        rows, codes = [], []
        for r, rotation in enumerate(self.rotations):
            turned = padded @ rotation
            first, second = (turned[:, k * half : (k + 1) * half] @ self.books[r, k].T for k in (0, 1))
            order = np.argsort(-second, axis=1)
            best = -np.sort(-second, axis=1)
            for i in range(len(vectors)):
                # For each first codeword, the second ones that lift the score over the threshold.
                n = np.searchsorted(-best[i], first[i] - self.threshold, side="right")
                if not n.any():
                    n[np.argmax(first[i])] = 1
                a = np.repeat(np.arange(words), n)
                b = order[i][np.arange(len(a)) - np.repeat(np.cumsum(n) - n, n)]
                rows.append(np.full(len(a), i))
                codes.append((r * words + a) * words + b)
        none = np.zeros(0, np.int64)
        return np.concatenate([none, *rows]), np.concatenate([none, *codes])


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(float)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # no overflow when squared
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _compared(table: pa.Table, cosine: float) -> pa.Table:
    """Links among the vectors of one filter (or between two groups of it).

    Every pair is counted in the first filter its vectors share, so no pair has to be listed.
    Returns the links counted per vector, and a vector standing for those it is connected to.
    """
    ids = table.column("vec_id").to_numpy()
    group, copies = table.column("part").to_numpy(), table.column("copies").to_numpy()
    unit = _unit(np.array(table.column("embedding").to_pylist(), float))
    near = unit @ unit.T >= cosine
    np.fill_diagonal(near, False)
    if table.column("low")[0].as_py() != table.column("high")[0].as_py():
        near &= group[:, None] != group[None, :]  # the groups' own pairs are compared elsewhere
    some = np.flatnonzero(near.any(axis=1))
    near, ids = near[np.ix_(some, some)], ids[some]
    lists = table.column("filters").take(pa.array(some)).to_pylist()
    here = table.column("filter")[0].as_py()
    earlier = [[f for f in own if f < here] for own in lists]
    known = {f: k for k, f in enumerate(sorted({f for own in earlier for f in own}))}
    member = np.zeros((len(ids), len(known)), np.float32)
    for i, own in enumerate(earlier):
        member[i, [known[f] for f in own]] = 1
    links = (near & (member @ member.T == 0)) @ copies[some]
    root = np.arange(len(ids))
    while len(ids):
        low = np.minimum(root, np.where(near, root[None, :], len(ids)).min(axis=1))
        low = low[low]
        if (low == root).all():
            break
        root = low
    return pa.table({"vec_id": ids, "links": links.astype(np.int64), "root": ids[root] if len(ids) else ids})


def near_vectors(vectors: DataFrame, cosine: float = LEAST_COSINE, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``cosine``.

    ``vectors(vec_id, embedding, label)`` gives one row per ``vec_id``: ``n_links`` (other vectors
    linked directly), ``component_id`` (the smallest ``vec_id`` that links reach) and ``kept``. A
    row whose label is NULL, or whose vector is NULL, empty, zero or holds NULL or non-finite
    components, is linked with nothing. Only vectors of equal length are compared.
    ``vec_id`` should be unique: of several rows with one id, any one is compared.
    """
    numbers = F.transform("embedding", lambda x: x.cast("double"))
    sound = ~F.exists(numbers, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vectors.where(
        F.col("label").isNotNull() & F.col("vec_id").isNotNull() & (F.size("embedding") > 0)
        & sound & F.exists(numbers, lambda x: x != 0)
    )
    usable = usable.select(F.col("vec_id").cast("long"), "label", numbers.alias("embedding")).dropDuplicates(["vec_id"])
    # Equal vectors are compared as one, which stands for all its copies.
    digests = [F.xxhash64(F.lit(seed), "label", "embedding").alias(f"digest_{seed}") for seed in (0, 1)]
    usable = stored(usable.select("*", *digests), "cap_filters")
    equal = [F.size("embedding").alias("size"), "digest_0", "digest_1"]
    kinds = stored(usable.groupBy(*equal).agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")), "cap_filters")
    sizes = kinds.groupBy("size").count().collect()
    names = vectors.select(F.col("vec_id").cast("long").alias("vec_id"))
    if not sizes:
        return names.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    # Each length has its own filters, numbered from ``offset``. So few vectors that one task compares
    # them all share a single filter.
    codes, offset = {}, 0
    for size, rows in sorted(sizes):
        code = ProductCode.fit(size, rows) if rows > group_rows else None
        codes[size] = offset, code
        offset += code.count if code else 1

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            lengths = pc.list_value_length(whole.column("embedding")).to_numpy(zero_copy_only=False)
            for size, start in ((n, k) for n in np.unique(lengths) for k in range(0, np.count_nonzero(lengths == n), 1024)):
                batch = whole.take(pa.array(np.flatnonzero(lengths == size)[start : start + 1024]))
                offset, code = codes[size]
                if code:
                    row, filters = code.filters(_unit(np.array(batch.column("embedding").to_pylist(), float)))
                    filters = filters[np.argsort(row, kind="stable")] + offset
                    own = [np.sort(f) for f in np.split(filters, np.cumsum(np.bincount(row, minlength=len(batch)))[:-1])]
                else:
                    own = [[offset]] * len(batch)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c) for c in ("vec_id", "copies", "label", "embedding")), pa.array(own, pa.list_(pa.int64()))],
                    ["vec_id", "copies", "label", "embedding", "filters"],
                )

    def compared(table: pa.Table) -> pa.Table:
        return _compared(table, cosine)

    kind = usable.schema["label"].dataType.simpleString()
    coded = stored(
        usable.join(kinds.select(F.col("first").alias("vec_id"), "copies"), "vec_id")
        .select("vec_id", "copies", "label", "embedding")
        .mapInArrow(decoded, f"vec_id long, copies long, label {kind}, embedding array<double>, filters array<long>"),
        "cap_filters",
    )
    member = coded.select("vec_id", "label", F.explode("filters").alias("filter"))
    crowds = member.groupBy("label", "filter").agg(F.count("*").alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / group_rows).cast("int")
    # A large filter is cut into groups, and each group meets every other one once.
    met = member.join(crowds, ["label", "filter"]).withColumn("part", F.pmod(F.xxhash64("vec_id"), parts).cast("int"))
    others = F.explode(F.sequence(F.lit(0), parts - 1)).alias("other")
    met = met.select("vec_id", "label", "filter", "part", others).select(
        "*", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")
    )
    found = stored(
        met.drop("other", "label")
        .join(coded, "vec_id")
        .groupBy("label", "filter", "low", "high")
        .applyInArrow(compared, "vec_id long, links long, root long"),
        "cap_filters",
    )
    links = found.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    roots = connected_components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    judged = (
        kinds.join(links.withColumnRenamed("vec_id", "first"), "first", "left")
        .join(roots.withColumnRenamed("node", "first"), "first", "left")
        .select(
            "digest_0", "digest_1",
            (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "first").alias("component"),
        )
    )
    found = usable.select("vec_id", "digest_0", "digest_1").join(judged, ["digest_0", "digest_1"])
    return names.join(found, "vec_id", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
        F.coalesce("component", "vec_id").eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of all embeddings at a cosine of 0.98 within their label."""
    return near_vectors(read_table(spark, data_dir, "embeddings"))
