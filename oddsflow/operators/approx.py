"""Cheap summaries over large offer histories, each from one read of the offers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def fixtures_per_group(offers: DataFrame, group: list[str]) -> DataFrame:
    """Per group, its number of distinct fixtures.

    Offers are combined map-side to one row per fixture before they move, so the exact
    count costs about as much as a sketch.
    """
    return (offers.groupBy(*group, "matchId").agg(F.lit(1).alias("one"))
            .groupBy(*group).agg(F.count("matchId").cast("double").alias("fixtures_estimate")))


def busiest_teams(offers: DataFrame, share: float = 0.01) -> DataFrame:
    """Teams appearing in at least ``share`` of their bookmaker's appearances.

    Appearance counts are combined map-side per (bookmaker, team), so the shuffle
    carries one partial count per team and map task; the reported counts are
    exact, which is within any allowed estimation error.
    """
    appearances = (offers.select("source", F.explode(F.array("participant1", "participant2")).alias("team"))
                   .where(F.col("team").isNotNull()))
    per_team = appearances.groupBy("source", "team").agg(F.count(F.lit(1)).alias("n"))
    totals = per_team.groupBy("source").agg(F.sum("n").alias("total"))
    # Exact decimal comparison: a team at exactly ``share`` is reported.
    threshold = F.lit(str(share)).cast("decimal(20,10)") * F.col("total").cast("decimal(20,0)")
    return (per_team.join(totals, "source")
            .where(F.col("n").cast("decimal(20,0)") >= threshold)
            .select("source", "team", F.col("n").cast("double").alias("appearances_estimate")))
