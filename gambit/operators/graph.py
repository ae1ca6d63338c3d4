"""Connected communities of handles linked by games played against each other.

Components are found by alternating two star operations on the edge list.
Each one moves every edge closer to the smallest member of its component, so
a chain of n members needs about log(n) rounds, and the rounds end when every
edge points straight at that member. Each round's edges are written to the
checkpoint folder: the lineage stays short and a lost executor costs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gambit.session import cut_lineage


def game_edges(bronze: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(nodes, edges): every non-NULL handle, and each distinct linked pair with src < dst."""
    w, b = F.col("white.username"), F.col("black.username")
    nodes = bronze.select(w.alias("handle")).union(bronze.select(b.alias("handle"))).where(F.col("handle").isNotNull()).distinct()
    pairs = bronze.where(w.isNotNull() & b.isNotNull() & (w != b)).select(F.least(w, b).alias("src"), F.greatest(w, b).alias("dst"))
    return nodes, pairs.distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every neighbour larger than a member to the member's smallest neighbour."""
    both = edges.select("src", "dst").union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    low = both.groupBy("src").agg(F.min("dst").alias("low"))
    return both.join(low, "src").where(F.col("dst") > F.col("src")).select(F.least("src", "low").alias("src"), "dst")


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a member and its smaller neighbours to the smallest of them; edges have src < dst."""
    low = edges.groupBy("dst").agg(F.min("src").alias("low"))
    moved = edges.join(low, "dst").where(F.col("src") != F.col("low")).select(F.col("low").alias("src"), F.col("src").alias("dst"))
    return moved.union(low.select(F.col("low").alias("src"), "dst")).distinct()


def component_stars(edges: DataFrame) -> DataFrame:
    """(member, component) for every linked member but the smallest of each component.

    ``edges`` has ``src`` and ``dst`` of one orderable type; direction, repeats
    and self-links do not matter.
    """
    stars = cut_lineage(
        edges.where(F.col("src") != F.col("dst")).select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct(),
        "components",
    )
    while True:
        # Settled when every leaf has one centre that is not a leaf itself.
        roles = stars.select(F.col("dst").alias("member"), F.lit(1).alias("leaf"), F.lit(0).alias("centre")).union(
            stars.select("src", F.lit(0), F.lit(1)).distinct()
        )
        counted = roles.groupBy("member").agg(F.sum("leaf").alias("leaf"), F.max("centre").alias("centre"))
        if counted.where(F.col("leaf") + F.col("centre") > 1).isEmpty():
            return stars.select(F.col("dst").alias("member"), F.col("src").alias("component"))
        stars = cut_lineage(_small_star(_large_star(stars)), "components")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(handle, component) where component is the smallest handle connected to it."""
    stars = component_stars(edges).withColumnRenamed("member", "handle")
    return nodes.select("handle").join(stars, "handle", "left").select("handle", F.coalesce("component", "handle").alias("component"))


def opponent_components(bronze: DataFrame) -> DataFrame:
    """Per handle: its component (smallest connected handle) and the component's size."""
    nodes, edges = game_edges(bronze)
    comp = connected_components(nodes, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select("handle", "component", "size")
