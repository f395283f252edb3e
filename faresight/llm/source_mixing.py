"""Mix sources to target weights by temperature.

Each source's share of all tokens is raised to an exponent between 1 (as it is) and 0 (all alike).
The exponent is found by bisection, as the most even mix that repeats no source more often than
allowed, or the one of a wanted entropy. The weights are then met by reading each source in blocks,
in a shuffled order of its own: whole passes first, then blocks until the source's budget is used.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faresight.llm.storage import documents, stored

BLOCK_TOKENS = 1 << 20
#: No source is read more often than this when no other target is given.
MOST_REPEATS = 2.0
#: Sources are weighed on the driver, so their number must stay small.
MOST_SOURCES = 100_000
SEED = 17


@dataclass(frozen=True)
class Mix:
    """The exponent found, each source's weight, and the tokens of the mix."""

    exponent: float
    weights: np.ndarray
    budget: float


def word_count(text: Column) -> Column:
    """Words parted by single spaces or line breaks, and one for the end of the document."""
    gaps = F.translate(F.coalesce(text, F.lit("")), " \n", "")
    return F.length(F.coalesce(text, F.lit(""))) - F.length(gaps) + F.lit(2)


def _bisect(holds: Callable[[float], bool]) -> float:
    """The smallest exponent in [0, 1] for which a property that larger ones keep holds."""
    low, high = 0.0, 1.0
    if holds(low):
        return low
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (low, middle) if holds(middle) else (middle, high)
    return high


def temperature_mix(
    tokens: np.ndarray, budget: float | None = None, entropy: float | None = None, repeats: float | None = MOST_REPEATS
) -> Mix:
    """Weights for sources holding ``tokens`` each.

    With ``entropy`` (bits), the mix of that entropy, or the nearest one possible; otherwise the
    most even mix that reads no source more than ``repeats`` times. Without ``budget`` the mix is
    as large as it must be for every document to be read at least once.
    """
    tokens = np.asarray(tokens, float)
    shares = tokens / tokens.sum()

    def weights(exponent: float) -> np.ndarray:
        raised = shares**exponent
        return raised / raised.sum()

    def size(w: np.ndarray) -> float:
        return float(np.max(tokens / w)) if budget is None else budget

    def bits(w: np.ndarray) -> float:
        return float(-(w * np.log2(w)).sum())

    if entropy is not None:
        exponent = _bisect(lambda e: bits(weights(e)) <= entropy)
    else:
        exponent = _bisect(lambda e: float(np.max(weights(e) * size(weights(e)) / tokens)) <= (repeats or np.inf) + 1e-9)
    found = weights(exponent)
    return Mix(exponent, found, size(found))


def mix_sources(
    docs: DataFrame,
    budget: float | None = None,
    entropy: float | None = None,
    repeats: float | None = MOST_REPEATS,
    block_tokens: int = BLOCK_TOKENS,
    seed: int = SEED,
) -> DataFrame:
    """``docs(doc_id, text, source, ...)`` read as often as the mix asks, one row for each reading.

    Adds ``epoch`` (0 for a source's first pass) and ``mix_order``; sorting by both gives the
    shuffled reading order. Columns that already have these names are replaced. Each source gives
    its budget of tokens to within one document. A NULL source is a source of its own, documents
    with NULL or empty text count as one token, rows that share a ``doc_id`` are read equally
    often, and an empty table gives an empty mix. See :func:`temperature_mix` for the targets.
    """
    docs = docs.drop("epoch", "mix_order")
    sizes = stored(docs.select("source", _ticket(seed).alias("ticket"), word_count(F.col("text")).alias("tokens")), "mixing")
    totals = sizes.groupBy("source").agg(F.sum("tokens").alias("tokens"))
    rows = totals.limit(MOST_SOURCES + 1).collect()
    if len(rows) > MOST_SOURCES:
        raise ValueError(f"more than {MOST_SOURCES} sources")
    if not rows:
        return docs.withColumns({"epoch": F.lit(0), "mix_order": F.lit(0).cast("long")})
    tokens = np.array([r.tokens for r in rows], float)
    mix = temperature_mix(tokens, budget, entropy, repeats)
    wanted = np.round(mix.weights * mix.budget)
    passes = np.floor(wanted / tokens + 1e-9)
    plan = docs.sparkSession.createDataFrame(
        [
            (r.source, int(1 + r.tokens // block_tokens), int(p), float(w - p * r.tokens))
            for r, w, p in zip(rows, wanted, passes, strict=True)
        ],
        "source string, blocks long, passes int, rest double",
    )
    plan = F.broadcast(plan)  # one row a source, at most MOST_SOURCES
    placed = sizes.join(plan, sizes["source"].eqNullSafe(plan["source"])).drop(plan["source"])
    placed = placed.withColumn("block", _block_order(F.col("ticket"), F.col("blocks"), F.col("passes"), seed))
    # The block in which a source's last, partial pass ends: sums per block, then inside that block.
    blocks = placed.groupBy("source", "block", "rest").agg(F.sum("tokens").alias("tokens"))
    before = Window.partitionBy("source").orderBy("block")
    upto = blocks.select("source", "block", "rest", "tokens", F.sum("tokens").over(before).alias("upto"))
    last = upto.where("upto > rest").groupBy("source").agg(
        F.min("block").alias("last_block"), F.min_by(F.col("rest") - F.col("upto") + F.col("tokens"), "block").alias("left")
    )
    last = F.broadcast(stored(last, "mixing"))  # one row a source again
    inside = placed.join(last, placed["source"].eqNullSafe(last["source"]) & (F.col("block") == F.col("last_block"))).drop(last["source"])
    by_ticket = Window.partitionBy("source").orderBy("ticket")
    ends = (
        inside.withColumn("upto", F.sum("tokens").over(by_ticket))
        .where("upto > left")
        .groupBy("source")
        .agg(F.min("ticket").alias("last_ticket"), F.first("last_block").alias("last_block"))
    )
    ends = F.broadcast(stored(ends, "mixing"))

    # The rows travel as one column, so that their own columns cannot clash with those of the plan.
    named = docs.select(F.struct(*docs.columns).alias("_row"), "source", _ticket(seed).alias("_ticket"))
    named = named.join(plan, named["source"].eqNullSafe(plan["source"]), "left").drop(plan["source"])
    named = named.join(ends, named["source"].eqNullSafe(ends["source"]), "left").drop(ends["source"])
    block = _block_order(F.col("_ticket"), F.col("blocks"), F.col("passes"), seed)
    more = (block < F.col("last_block")) | ((block == F.col("last_block")) & (F.col("_ticket") < F.col("last_ticket")))
    readings = F.col("passes") + F.when(F.col("last_block").isNull(), (F.col("rest") > 0).cast("int")).otherwise(more.cast("int"))
    read = named.withColumn("_readings", readings).where("_readings > 0")
    read = read.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("_readings") - 1)))
    # Blocks of all sources in random order, and the documents of a block in random order.
    block = F.xxhash64("source", _block_order(F.col("_ticket"), F.col("blocks"), F.col("epoch"), seed))
    inside = F.shiftrightunsigned(F.xxhash64("_ticket", "epoch"), 32)
    order = F.shiftleft(F.shiftright(block, 32), 32).bitwiseOR(inside)
    return read.select("_row.*", "epoch", order.alias("mix_order"))


def _ticket(seed: int) -> Column:
    """A document's fixed random number, which places it in a block and inside that block."""
    return F.xxhash64(F.col("doc_id"), F.lit(seed))


def _block_order(ticket: Column, blocks: Column, epoch: Column, seed: int) -> Column:
    """A random number of the document's block, another one for every pass over the source."""
    return F.xxhash64(F.pmod(F.shiftrightunsigned(ticket, 20), blocks), epoch, F.lit(seed))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents a balanced mix reads, how often and in which order."""
    mixed = mix_sources(documents(spark, data_dir))
    return mixed.select("doc_id", "source", "epoch", "mix_order", word_count(F.col("text")).cast("long").alias("tokens"))
