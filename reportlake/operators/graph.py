"""Connected components of a graph held as a DataFrame of edges.

The components are found with the alternating large-star / small-star
rounds of Kiveris et al., "Connected Components in MapReduce and Beyond"
(SoCC 2014): each round is one aggregation and one join over the edge list,
and the number of rounds grows with the logarithm of the graph size, not its
diameter, so long chains (a site revisited day after day) converge quickly.
Every round's edges are checkpointed to the shared folder, so lineage stays
short and a lost executor costs at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportlake.session import ensure_checkpoint_dir

MAX_ROUNDS = 64


def _normalized(edges: DataFrame) -> DataFrame:
    """Undirected edges as (u < v), without loops or repeats."""
    return edges.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).where(
        F.col("u") != F.col("v")
    ).distinct()


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node of that
    node's closed neighbourhood."""
    adj = _both_ways(edges)
    low = adj.groupBy("u").agg(F.min("v").alias("m"))
    out = adj.where(F.col("v") > F.col("u")).join(low, "u").select(
        F.col("v").alias("u"), F.least(F.col("u"), F.col("m")).alias("v")
    )
    return _normalized(out)


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    lower = _both_ways(edges).where(F.col("v") < F.col("u"))
    low = lower.groupBy("u").agg(F.min("v").alias("m"))
    out = lower.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
        low.select("u", F.col("m").alias("v"))
    )
    return _normalized(out)


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every component is a star around its smallest node: no node
    is the larger end of one edge and the smaller end of another, and no
    node hangs on two centres."""
    centres = edges.select("u").distinct()
    leaves = edges.select(F.col("v").alias("u")).distinct()
    if not centres.join(leaves, "u", "left_semi").isEmpty():
        return False
    return edges.groupBy("v").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).isEmpty()


def connected_components(edges: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """(node, component) for every node on an edge of ``edges`` (columns
    ``u`` and ``v``, comparable ids); the component is its smallest node.

    Nodes without edges are not listed: each is a component of its own.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    current = _normalized(edges).checkpoint()
    for _ in range(max_rounds):
        current = _small_star(_large_star(current)).checkpoint()
        if _is_star_forest(current):
            break
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    return current.select(F.col("v").alias("node"), F.col("u").alias("component")).unionByName(
        current.select(F.col("u").alias("node"), F.col("u").alias("component")).distinct()
    )


def component_sizes(labels: DataFrame) -> DataFrame:
    """Add ``size``, the number of nodes of each node's component."""
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).cast("int").alias("size"))
    return labels.join(sizes, "component")
