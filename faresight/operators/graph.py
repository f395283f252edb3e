"""PageRank over a weighted directed graph, as distributed power iteration.

Each iteration joins the ranks to the out-edges (weights already divided by the source's
total out-weight), sums contributions per target and adds the teleport mass. The rank of nodes
without out-edges would be spread evenly, like the teleport mass; it only scales all ranks alike,
so it is left out of the loop and restored by normalising at the end. The ranks are checkpointed
(reliable storage under ``spark.checkpoint.dir``) every ``block`` steps: the plan stays small, the
lineage is cut, and a lost executor recomputes at most one block. The edges are stored once,
partitioned by source node. After each block the largest relative change over the block decides
whether to stop; it bounds the change of every step in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faresight.session import shared_dir


def _step(ranks: DataFrame, nodes: DataFrame, edges: DataFrame, n: int, d: float) -> DataFrame:
    contributions = (
        edges.join(ranks, edges["src"] == ranks["node"], "inner")
        .groupBy(F.col("dst").alias("node"))
        .agg(F.sum(F.col("rank") * F.col("p")).alias("c"))
    )
    rank = F.lit((1 - d) / n) + F.lit(d) * F.coalesce(F.col("c"), F.lit(0.0))
    return nodes.join(contributions, "node", "left").select("node", rank.alias("rank"))


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-9,
    max_iterations: int = 500,
    block: int = 5,
) -> DataFrame:
    """Ranks of every node of ``edges (src, dst, weight)``; ranks sum to 1.

    Nodes are every ``src`` and ``dst``; a node without out-weight is dangling and spreads its
    rank evenly over all nodes.
    """
    spark = edges.sparkSession
    shared_dir(spark)
    weighted = edges.groupBy("src", "dst").agg(F.sum("weight").alias("w"))
    out = weighted.groupBy("src").agg(F.sum("w").alias("out_w"))
    norm = (
        weighted.join(out.where("out_w > 0"), "src")
        .select("src", "dst", (F.col("w") / F.col("out_w")).alias("p"))
        .repartition("src")
        .checkpoint()
    )
    nodes = (
        edges.select(F.col("src").alias("node"))
        .union(edges.select(F.col("dst").alias("node")))
        .distinct()
        .checkpoint()
    )
    n = nodes.count()
    ranks = nodes.select("node", F.lit(1.0 / n).alias("rank")).checkpoint()
    done = 0
    while done < max_iterations:
        previous = ranks
        for _ in range(block):
            ranks = _step(ranks, nodes, norm, n, damping)
            done += 1
        ranks = ranks.checkpoint()
        change = (
            ranks.join(previous.withColumnRenamed("rank", "old"), "node")
            .agg(F.max(F.abs(F.col("rank") - F.col("old")) / F.col("rank")))
            .first()[0]
        )
        if change is not None and change < tolerance:
            break
    else:
        raise RuntimeError(f"ranks still change by more than {tolerance} after {done} steps")
    total = ranks.agg(F.sum("rank")).first()[0]
    return ranks.select("node", (F.col("rank") / F.lit(total)).alias("rank"))
