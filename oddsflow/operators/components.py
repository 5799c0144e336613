"""Connected components of an undirected graph, by alternating star contractions.

Each round first links every node's larger neighbours to the smallest node it
knows (large star), then every node's smaller neighbours likewise (small star).
The number of rounds grows with the logarithm of the longest chain, and a round
never holds one node's neighbours together: the smallest is a combining
aggregate and the links are rewritten by an equi-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsflow.session import reliable_checkpoint


def _relink(edges: DataFrame) -> DataFrame:
    """Replace each ``(node, other)`` by ``(other, smallest)`` of the node's others and itself."""
    smallest = edges.groupBy("node").agg(F.min("other").alias("smallest"))
    return edges.join(smallest, "node").withColumn("smallest", F.least("node", "smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
    return (_relink(both).where(F.col("other") > F.col("node"))
            .select(F.col("other").alias("node"), F.col("smallest").alias("other")))


def _small_star(edges: DataFrame) -> DataFrame:
    linked = _relink(edges)
    return (linked.select(F.explode(F.array("node", "other")).alias("node"), F.col("smallest").alias("other"))
            .where(F.col("node") != F.col("other")).distinct())


def _is_star_forest(edges: DataFrame) -> bool:
    """Whether each node has one link and no node is both an end and a centre."""
    seen = edges.select(F.explode(F.array(
        F.struct(F.col("node").alias("id"), F.lit(1).alias("ends"), F.lit(0).alias("centre")),
        F.struct(F.col("other").alias("id"), F.lit(0).alias("ends"), F.lit(1).alias("centre")))).alias("s"))
    tangled = (seen.groupBy("s.id").agg(F.sum("s.ends").alias("ends"), F.max("s.centre").alias("centre"))
               .where(F.col("ends") + F.col("centre") > 1))
    return tangled.limit(1).count() == 0


def connected_components(links: DataFrame, a: str = "src", b: str = "dst") -> DataFrame:
    """``(id, component)`` for every node with a link: the smallest node reachable from it.

    Links may repeat and point either way; loops and links with a null end are ignored.
    """
    edges = reliable_checkpoint(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct())
    while not _is_star_forest(edges):
        edges = reliable_checkpoint(_small_star(_large_star(edges)))
    return (edges.select(F.col("node").alias("id"), F.col("other").alias("component"))
            .unionByName(edges.select(F.col("other").alias("id"), F.col("other").alias("component")).distinct()))
