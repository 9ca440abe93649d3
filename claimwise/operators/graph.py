"""Connected components over an edge list, as iterated DataFrame joins.

The edges are rewritten by alternating "large star" and "small star" steps:
each step hangs a node's neighbours below the smallest of them, so long chains
fold up in a number of rounds that grows with the logarithm of their length.
The loop ends only when a round changes nothing. Every round is written to the
cluster's shared checkpoint folder, so a lost executor never replays the loop.

Minima are aggregated before the shuffle and joined back, so no task gathers
the neighbours of a busy node.

Edges are built by linking each member of a group to the group's smallest
member (a star), never every pair within a group, so a group shared by a
third of all nodes costs one edge per node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwise.session import ensure_checkpoint_dir


def star_edges(members: DataFrame, node: str, group: list[str]) -> DataFrame:
    """Edges (src, dst) from each node of a group to the group's smallest node.

    Rows with a NULL in ``group`` or ``node`` form no group.
    """
    keyed = members.where(F.col(node).isNotNull())
    for g in group:
        keyed = keyed.where(F.col(g).isNotNull())
    hubs = keyed.groupBy(*group).agg(F.min(node).alias("_hub"))
    return (
        keyed.join(hubs, group)
        .where(F.col(node) != F.col("_hub"))
        .select(F.col(node).alias("src"), F.col("_hub").alias("dst"))
        .distinct()
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node below the smallest node around it."""
    ends = links.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
        links.select(F.col("low").alias("node"), F.col("high").alias("other"))
    )
    smallest = ends.groupBy("node").agg(F.min("other").alias("low"))
    smallest = smallest.select("node", F.least("node", "low").alias("low"))
    return (
        ends.where(F.col("other") > F.col("node"))
        .join(smallest, "node")
        .select(F.col("other").alias("high"), "low")
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours below the smallest of them."""
    smallest = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = (
        links.join(smallest, "high")
        .where(F.col("low") != F.col("least"))
        .select(F.col("low").alias("high"), F.col("least").alias("low"))
    )
    return moved.unionByName(smallest.withColumnRenamed("least", "low")).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node with the smallest node id of its component.

    ``nodes`` has one column ``id``; ``edges`` has ``src`` and ``dst``
    (undirected). Returns ``id`` and ``component``.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    links = (
        edges.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low"))
        .distinct()
        .checkpoint()
    )
    before = None
    while True:
        links = _small_star(_large_star(links)).checkpoint()
        now = links.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))
        ).first()
        if now == before:
            break
        before = now
    return (
        nodes.select("id")
        .distinct()
        .join(links.withColumnRenamed("high", "id"), "id", "left")
        .select("id", F.coalesce("low", "id").alias("component"))
    )
