"""Connected components of an undirected graph held as an edge DataFrame.

The alternating large-star / small-star rounds of Kiveris, Lattanzi, Mirrokni,
Rastogi and Vassilvitskii ("Connected Components in MapReduce and Beyond",
SoCC 2014) turn every component into a star around its smallest node in
O(log^2 n) rounds. Each round is a few aggregates and equi-joins over the
edges; the per-node minimum is a partial aggregate, so a node of very high
degree is reduced map-side. The minima are stored before the edges join them:
both sides of that join are then plain table scans, which adaptive execution
splits when one node (the root of a large component) holds most edges. Edges
are stored after every step, so lineage stays short and a lost executor
recomputes at most one step.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelens.session import checkpoint_root, materialize_at, remove_own_folder, scratch_dir


Store = Callable[[DataFrame], DataFrame]


def _both_ways(edges: DataFrame) -> DataFrame:
    """Every edge in both directions; edges are stored with src > dst and
    without repeats, so no edge appears twice."""
    return edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def _large_star(edges: DataFrame, stored: Store) -> DataFrame:
    """Link every larger neighbour of a node to the smallest of the node and
    its neighbours."""
    adj = _both_ways(edges)
    low = stored(adj.groupBy("src").agg(F.min("dst").alias("_m")).withColumn("_m", F.least("_m", "src")))
    return (
        adj.filter(F.col("dst") > F.col("src"))
        .join(low, "src")
        .select(F.col("dst").alias("src"), F.col("_m").alias("dst"))
        .distinct()
    )


def _small_star(edges: DataFrame, stored: Store) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    low = stored(edges.groupBy("src").agg(F.min("dst").alias("_m")))
    linked = edges.join(low, "src").select(F.col("dst").alias("src"), F.col("_m").alias("dst"))
    own = low.select("src", F.col("_m").alias("dst"))
    return linked.unionByName(own).filter(F.col("src") != F.col("dst")).distinct()


def _same_edges(a: DataFrame, b: DataFrame) -> bool:
    """Whether two duplicate-free edge sets are equal, in one job."""
    x = a.withColumn("_a", F.lit(True))
    y = b.withColumn("_b", F.lit(True))
    return x.join(y, ["src", "dst"], "full_outer").filter(F.col("_a").isNull() | F.col("_b").isNull()).isEmpty()


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """(node, component): the smallest node id of each node's component.

    `nodes` has a `node` column; `edges` has `src` and `dst` (self-loops and
    repeats are allowed). Isolated nodes are their own component. Each round's
    edges are written once to the shared checkpoint folder and read back, and
    the folder of the round before is then removed.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    made: list[str] = []

    def stored(df: DataFrame) -> DataFrame:
        path = scratch_dir(spark, "components")
        made.append(path)
        return materialize_at(df, path)

    current = stored(
        edges.filter(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
        .distinct()
    )
    for _ in range(max_rounds):
        # Each step reads its input several times; reading a stored table
        # keeps that cheap and stops the plans from nesting.
        nxt = stored(_small_star(stored(_large_star(current, stored)), stored))
        same = _same_edges(nxt, current)
        current = nxt
        # Folders of earlier steps, made by this call, are no longer read.
        while len(made) > 1:
            remove_own_folder(spark, made.pop(0))
        if same:
            break
    else:
        raise RuntimeError(f"components did not converge in {max_rounds} rounds")
    roots = current.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    return (
        nodes.select("node")
        .distinct()
        .join(roots, "node", "left")
        .select("node", F.coalesce(F.col("component"), F.col("node")).alias("component"))
    )
