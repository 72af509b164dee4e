"""Record linkage: group customers that share identifying values into clusters.

Customers sharing a link key are connected to the smallest customer of that key (a star),
never to every other member, so a key shared by millions of rows adds one edge per row,
not one per pair. Clusters are the connected components of these edges, found by
rewriting edges towards the smallest customer; every round's edges are checkpointed to the
shared checkpoint folder, which keeps lineage short and makes a lost executor recompute one
round at most.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.session import ensure_rdd_checkpoint_dir, written


def star_edges(df: DataFrame, node: str, link_key: Column) -> DataFrame:
    """Edges ``(src, dst)`` from every row with a non-NULL ``link_key`` to the smallest
    ``node`` sharing that key. The smallest nodes are found by an aggregation, which combines inside each
    task, and written first, so that the rows of a common key are split over many tasks."""
    keyed = df.select(F.col(node).alias("src"), link_key.alias("_link")).where(
        F.col("_link").isNotNull())
    roots = written(keyed.groupBy("_link").agg(F.min("src").alias("dst")), "link-roots")
    return (keyed.join(roots, "_link", "inner").where(F.col("src") != F.col("dst"))
            .select("src", "dst"))


def _with_smallest(pairs: DataFrame) -> DataFrame:
    """``pairs`` of ``node, neighbour`` with the node's smallest neighbour added as ``low``.

    An aggregation and a join rather than a window: the aggregation combines inside each task, and its
    result is often small enough to be broadcast. Otherwise a hub's edges, two numbers each, meet in
    one task; writing the result first would split them, but costs more per round than it saves."""
    lows = pairs.groupBy("node").agg(F.min("neighbour").alias("low"))
    return pairs.join(lows, "node")


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "node") -> DataFrame:
    """``node, component``: the smallest node id reachable from each node.

    ``nodes`` has one row per node in column ``node``; ``edges`` has ``src, dst`` and is
    treated as undirected. Edges with a NULL end are ignored.

    Alternates two rewrites until the edges stop changing. The first hangs each node's larger
    neighbours on the smallest node it knows, the second does the same with its smaller ones.
    Both keep components whole, and long chains fold up on themselves, so the rounds grow with
    the logarithm of a chain's length rather than with the length. In the end every node has
    one edge, to the smallest node of its component.
    """
    ensure_rdd_checkpoint_dir(nodes.sparkSession)
    down = (edges.where(F.col("src") != F.col("dst"))
            .select(F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("neighbour"))
            .distinct().checkpoint())
    before = None
    while True:
        state = down.agg(F.count("*").alias("n"),
                         F.expr("bit_xor(xxhash64(node, neighbour))").alias("digest")).first()
        if state == before or state["n"] == 0:
            break
        before = state
        both = down.unionByName(down.select(F.col("neighbour").alias("node"),
                                            F.col("node").alias("neighbour")))
        larger = (_with_smallest(both).where(F.col("neighbour") > F.col("node"))
                  .select(F.col("neighbour").alias("node"),
                          F.least("low", "node").alias("neighbour")).distinct())
        smaller = _with_smallest(larger)
        down = (smaller.select("node", F.col("low").alias("neighbour"))
                .unionByName(smaller.where(F.col("neighbour") != F.col("low"))
                             .select(F.col("neighbour").alias("node"),
                                     F.col("low").alias("neighbour")))
                .distinct().checkpoint())
    roots = down.select(F.col("node").alias(node), F.col("neighbour").alias("_root"))
    return (nodes.select(node).join(roots, node, "left")
            .select(node, F.coalesce("_root", node).alias("component")))


def cluster(df: DataFrame, node: str, link_keys: Sequence[Column],
            cluster_name: str = "cluster_id") -> DataFrame:
    """``node, cluster_name`` for every row of ``df``: linked rows share the smallest id.

    Only nodes with at least one link take part in the iterations; every other node is its
    own cluster and joins back at the end.
    """
    ensure_rdd_checkpoint_dir(df.sparkSession)
    names = [f"_link{i}" for i in range(len(link_keys))]
    keyed = df.select(node, *[k.alias(n) for k, n in zip(link_keys, names)]).checkpoint()
    edges = None
    for name in names:
        part = star_edges(keyed, node, F.col(name))
        edges = part if edges is None else edges.unionByName(part)
    edges = edges.checkpoint()
    linked = (edges.select(F.col("src").alias(node))
              .unionByName(edges.select(F.col("dst").alias(node))).distinct())
    comps = connected_components(linked, edges, node)
    return (keyed.select(node).distinct().join(comps, node, "left")
            .select(node, F.coalesce("component", node).alias(cluster_name)))
