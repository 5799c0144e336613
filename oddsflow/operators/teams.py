"""Team-name resolution across bookmakers by connected components.

Nodes are ``(source, team)`` spellings.  Two spellings are linked when they are
identical across bookmakers, or when a fixture of each bookmaker shares
kick-off and competition and one side's name is identical (then home links to
home and away to away).  Clusters are the connected components, labelled by
their smallest ``source|team`` string.

Fixture links come from two equi-joins on (kick-off, competition, home name) and
(kick-off, competition, away name), never from pairing every fixture of a
kick-off with every other.  Components come from alternating star
contractions, whose rounds grow with the logarithm of the longest chain of names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsflow.functions.time import parse_instant
from oddsflow.operators.components import connected_components


def node_id(source, team):
    return F.concat(source, F.lit("|"), team)


def team_nodes(offers: DataFrame) -> DataFrame:
    """Every non-null participant spelling per bookmaker: ``(source, team, id)``."""
    names = offers.select("source", F.explode(F.array("participant1", "participant2")).alias("team"))
    return (names.where(F.col("team").isNotNull()).distinct()
            .withColumn("id", node_id(F.col("source"), F.col("team"))))


def fixtures(offers: DataFrame) -> DataFrame:
    """Distinct fixtures with a parsable kick-off and a competition."""
    return (offers.select("source", "matchId", "participant1", "participant2",
                          parse_instant(F.col("startDate")).alias("kickoff"), "competition")
            .where(F.col("kickoff").isNotNull() & F.col("competition").isNotNull())
            .distinct())


def team_edges(offers: DataFrame, a: str = "book_a", b: str = "book_b") -> DataFrame:
    """Links between spellings, ``(src, dst)``."""
    nodes = team_nodes(offers)
    same = (nodes.where(F.col("source") == a).select("team")
            .join(nodes.where(F.col("source") == b).select("team"), "team")
            .select(node_id(F.lit(a), F.col("team")).alias("src"),
                    node_id(F.lit(b), F.col("team")).alias("dst")))
    fx = fixtures(offers)
    fa = fx.where(F.col("source") == a).select(
        "kickoff", "competition", F.col("participant1").alias("a1"), F.col("participant2").alias("a2"))
    fb = fx.where(F.col("source") == b).select(
        "kickoff", "competition", F.col("participant1").alias("b1"), F.col("participant2").alias("b2"))
    by_home = fa.join(fb, (fa.kickoff == fb.kickoff) & (fa.competition == fb.competition) & (fa.a1 == fb.b1))
    by_away = fa.join(fb, (fa.kickoff == fb.kickoff) & (fa.competition == fb.competition) & (fa.a2 == fb.b2))
    linked = by_home.select("a1", "a2", "b1", "b2").unionByName(by_away.select("a1", "a2", "b1", "b2"))
    sides = linked.select(F.explode(F.array(
        F.struct(F.col("a1").alias("x"), F.col("b1").alias("y")),
        F.struct(F.col("a2").alias("x"), F.col("b2").alias("y")))).alias("e"))
    fixture_links = (sides.where(F.col("e.x").isNotNull() & F.col("e.y").isNotNull())
                     .select(node_id(F.lit(a), F.col("e.x")).alias("src"),
                             node_id(F.lit(b), F.col("e.y")).alias("dst")))
    return same.unionByName(fixture_links).distinct()


def team_clusters(offers: DataFrame) -> DataFrame:
    """One row per spelling: its cluster label and the cluster's size."""
    nodes = team_nodes(offers)
    linked = connected_components(team_edges(offers))
    labels = nodes.select("id").join(linked, "id", "left").select("id", F.coalesce("component", "id").alias("cluster"))
    sized = labels.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (nodes.join(labels, "id").join(sized, "cluster")
            .select("source", "team", "cluster", "cluster_size"))


def with_team_clusters(quotes: DataFrame, clusters: DataFrame) -> DataFrame:
    """Add ``team1``/``team2``: the clusters of the quote's home and away spellings.

    The cluster table has one row per spelling, so the joins never multiply quotes.
    """
    lookup = clusters.select(F.col("source").alias("c_source"), F.col("team").alias("c_team"), "cluster")
    home = lookup.select(F.col("c_source").alias("h_source"), F.col("c_team").alias("h_team"),
                         F.col("cluster").alias("team1"))
    away = lookup.select(F.col("c_source").alias("w_source"), F.col("c_team").alias("w_team"),
                         F.col("cluster").alias("team2"))
    joined = (quotes
              .join(home, (F.col("source") == F.col("h_source")) & (F.col("participant1") == F.col("h_team")), "left")
              .join(away, (F.col("source") == F.col("w_source")) & (F.col("participant2") == F.col("w_team")), "left"))
    return joined.drop("h_source", "h_team", "w_source", "w_team")
