"""How long positive opportunities stay open across successive crawls.

An offer's prices stand from one crawl to the next.  At each crawl instant a market is an
opportunity when exactly two bookmakers have one standing offer each; their margin is the
flagship one.  A *spell* is a maximal run of instants with a positive margin.  It opens at its
first instant and closes at the first later instant without one, be it that prices changed, an
offer left the market or another one joined it.  A spell still positive at the last instant is open.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oddsflow.functions.odds import arbitrage_margin
from oddsflow.operators.alerts import paired_instants
from oddsflow.operators.history import standing_quotes
from oddsflow.schemas import MATCH_KEY
from oddsflow.session import reliable_checkpoint


def positive_instants(quotes: DataFrame) -> DataFrame:
    """The instants at which a market has a positive flagship margin, with their place among all of its instants."""
    # Checkpointed, so that the ids are the same for every use.
    standing = reliable_checkpoint(standing_quotes(quotes, [*MATCH_KEY, "odds"]).where(F.col("criteria").isNotNull())
                                   .withColumn("vid", F.monotonically_increasing_id()))
    # There are as many prices as crawls: too many to broadcast, whatever their estimated size.
    odds = lambda vid, name: standing.select(F.col("vid").alias(vid), F.col("odds").alias(name)).hint("merge")
    return (paired_instants(standing).join(odds("x", "odds1"), "x").join(odds("y", "odds2"), "y")
            .select(*MATCH_KEY, "at", "next_at", "place", arbitrage_margin(F.col("odds1"), F.col("odds2")).alias("arbitrage"))
            .where(F.col("arbitrage") > 0))


def positive_spells(quotes: DataFrame) -> DataFrame:
    """One row per spell of positive margin, per market."""
    # Within a spell the places follow each other, so they keep their distance to the row number.
    number = F.row_number().over(Window.partitionBy(*MATCH_KEY).orderBy("at"))
    state = positive_instants(quotes).withColumn("spell", F.col("place") - number)
    spells = state.groupBy(*MATCH_KEY, "spell").agg(
        F.min("at").alias("opened_at"),
        F.max(F.struct("at", "next_at")).alias("last"),
        F.count(F.lit(1)).alias("crawls_open"),
        F.max("arbitrage").alias("peak_arbitrage"))
    closed_at = F.col("last.next_at")
    return spells.select(
        *MATCH_KEY, "opened_at", closed_at.alias("closed_at"),
        closed_at.isNull().alias("still_open"),
        (F.unix_seconds(F.coalesce(closed_at, F.col("last.at"))) - F.unix_seconds("opened_at")).alias("open_seconds"),
        "crawls_open", "peak_arbitrage")
