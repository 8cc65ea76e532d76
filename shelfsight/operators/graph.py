"""Connected components of an undirected graph held as an edge DataFrame.

Uses the alternating large-star / small-star rounds of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014): every round is a
few aggregations and joins over the edge list, and the number of rounds grows
with the logarithm of the component size, not its diameter.  Each round's
edges are checkpointed so the lineage stays short.  No step gathers a
component in one task: a hub node's neighbours are processed as join rows,
which adaptive execution can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsight.session import materialize


def _normalize(edges: DataFrame) -> DataFrame:
    """Undirected edges as (hi, lo) with hi > lo, without self loops or repeats."""
    return (
        edges.where(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b")))
        .select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
        .distinct()
    )


def _large_star(e: DataFrame) -> DataFrame:
    adj = e.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        e.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
    )
    m = adj.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    out = adj.join(m, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("a"), F.col("m").alias("b"))
    return _normalize(out)


def _small_star(e: DataFrame) -> DataFrame:
    m = e.groupBy("hi").agg(F.min("lo").alias("m"))
    joined = e.join(m, "hi")
    out = joined.select(F.col("lo").alias("a"), F.col("m").alias("b")).unionByName(
        m.select(F.col("hi").alias("a"), F.col("m").alias("b"))
    )
    return _normalize(out)


def _unsettled(e: DataFrame) -> int:
    """Edges that keep the graph from being stars centred at their minima."""
    multi = e.groupBy("hi").agg(F.count("*").alias("n")).where(F.col("n") > 1).select("hi")
    centres = e.select(F.col("lo").alias("hi")).distinct()
    return multi.unionByName(centres.join(e.select("hi").distinct(), "hi", "inner")).limit(1).count()


def connected_components(
    edges: DataFrame,
    nodes: DataFrame | None = None,
    *,
    src: str = "src",
    dst: str = "dst",
    node: str = "node",
    max_rounds: int = 200,
) -> DataFrame:
    """Map every node to the smallest node id of its connected component.

    ``edges`` holds bigint ids in ``src`` and ``dst`` (NULL ends are ignored);
    ``nodes`` (column ``node``) adds nodes without edges.  Returns
    ``(node, component)``, one row per node.
    """
    e = materialize(_normalize(edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))))
    for _ in range(max_rounds):
        if _unsettled(e) == 0:
            break
        e = materialize(_small_star(_large_star(e)))
    else:
        raise RuntimeError(f"connected components did not settle in {max_rounds} rounds")
    labelled = e.select(F.col("hi").alias(node), F.col("lo").alias("component")).unionByName(
        e.select(F.col("lo").alias(node), F.col("lo").alias("component")).distinct()
    )
    if nodes is None:
        return labelled
    isolated = nodes.select(node).distinct().join(labelled, node, "left_anti")
    return labelled.unionByName(isolated.select(node, F.col(node).alias("component")))
