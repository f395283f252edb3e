"""Connected components of a link table, as DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faresight.llm.storage import stored


def _compress(parents: DataFrame) -> DataFrame:
    """Follow ``node -> parent`` until every parent is a root, doubling the step each time."""
    while True:
        up = parents.select(F.col("node").alias("parent"), F.col("parent").alias("grand"))
        parents = stored(
            parents.join(up, "parent", "left").select(
                "node",
                F.coalesce("grand", "parent").alias("parent"),
                (F.coalesce("grand", "parent") != F.col("parent")).alias("moved"),
            ),
            "components",
        )
        if parents.where("moved").isEmpty():
            return parents.select("node", "parent")
        parents = parents.select("node", "parent")


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node that ``links(a, b)`` joins to another one.

    A component's id is its smallest node. Each pass points every node at the smallest of itself and its neighbours, follows the pointers
    to their roots and replaces nodes by roots; links inside a root disappear. The number of passes
    is logarithmic in the size of a component. Self-links, repeated links and
    links with a NULL end add nothing.
    """
    live = links.select(F.col("a"), F.col("b")).where("a IS NOT NULL AND b IS NOT NULL")
    live = stored(live.where("a <> b").distinct(), "components")
    result = None
    while not live.isEmpty():
        both = live.union(live.select("b", "a"))
        parents = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
        parents = _compress(stored(parents.select("node", F.least("node", "low").alias("parent")), "components"))
        if result is None:
            result = parents.select("node", F.col("parent").alias("component"))
        else:
            up = parents.select(F.col("node").alias("component"), "parent")
            result = stored(
                result.join(up, "component", "left").select(
                    "node", F.coalesce("parent", "component").alias("component")
                ),
                "components",
            )
        a = parents.select(F.col("node").alias("a"), F.col("parent").alias("pa"))
        b = parents.select(F.col("node").alias("b"), F.col("parent").alias("pb"))
        live = stored(
            live.join(a, "a").join(b, "b").where("pa <> pb").select(F.col("pa").alias("a"), F.col("pb").alias("b")).distinct(),
            "components",
        )
    if result is None:
        return links.select(F.col("a").alias("node"), F.col("a").alias("component")).limit(0)
    return result
