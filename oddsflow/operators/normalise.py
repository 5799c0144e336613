"""Translate each bookmaker's raw offers into quotes in one shared vocabulary.

A quote carries the canonical market (``criteria``), a text line key and the
decimal prices.  Both translations are narrow: projections plus a broadcast
alias lookup, so normalising never shuffles the offers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsflow.functions.odds import scale_thousandths
from oddsflow.functions.text import (
    event_line_key,
    event_market_label,
    fixture_line_key,
    template_team_names,
)
from oddsflow.operators.dimensions import map_market

FIXTURE_SOURCE = "book_a"
EVENT_SOURCE = "book_b"

QUOTE_COLUMNS = ["source", "matchId", "betId", "participant1", "participant2", "sport",
                 "competition", "criteria", "line", "odds"]
EVENT_QUOTE_COLUMNS = QUOTE_COLUMNS + ["betType", "hash"]

# Offer columns carried through when present, for history and time-aware jobs.
PASSTHROUGH = ["label", "startDate", "captured_at", "landed_at", "payload_id", "run_day", "rawData"]


def _passthrough(df: DataFrame) -> list[str]:
    return [c for c in PASSTHROUGH if c in df.columns and c != "label"]


def fixture_quotes(offers: DataFrame, aliases: DataFrame,
                   source: str = FIXTURE_SOURCE) -> DataFrame:
    """Quotes from fixture-shaped offers (decimal prices, line in the option names).

    One row per offer row, repeats and unmapped offers included.
    """
    labelled = offers.select(
        F.lit(source).alias("source"),
        F.col("matchId").cast("string").alias("matchId"),
        F.col("betId").cast("string").alias("betId"),
        "participant1", "participant2", "sport", "competition",
        template_team_names(F.col("rawData.name.value"), F.col("participant1"),
                            F.col("participant2")).alias("label"),
        fixture_line_key(F.col("rawData.options.name.value")).alias("line"),
        F.col("rawData.options.price.odds").alias("odds"),
        *_passthrough(offers))
    return map_market(labelled, aliases, source)


def event_quotes(offers: DataFrame, aliases: DataFrame,
                 source: str = EVENT_SOURCE) -> DataFrame:
    """Quotes from event-shaped offers (prices and lines in thousandths).

    The label joins the templated criterion and the offer type; odds are scaled
    to decimal with null and zero prices dropped; ``hash`` is Spark's 32-bit
    Murmur3 of the two teams and the competition.
    """
    criterion = template_team_names(F.col("rawData.criterion.englishLabel"),
                                    F.col("participant1"), F.col("participant2"))
    labelled = offers.select(
        F.lit(source).alias("source"),
        F.col("matchId").cast("string").alias("matchId"),
        F.col("betId").cast("string").alias("betId"),
        "participant1", "participant2", "sport", "competition",
        event_market_label(criterion, F.col("rawData.betOfferType.englishName")).alias("label"),
        event_line_key(F.col("rawData.outcomes.line"),
                       F.col("rawData.outcomes.englishLabel")).alias("line"),
        scale_thousandths(F.col("rawData.outcomes.odds")).alias("odds"),
        F.col("rawData.betOfferType.englishName").alias("betType"),
        F.hash("participant1", "participant2", "competition").alias("hash"),
        *_passthrough(offers))
    return map_market(labelled, aliases, source)


def union_quotes(*quotes: DataFrame) -> DataFrame:
    """Stack quote sets by column name; columns one side lacks become null."""
    result = quotes[0]
    for other in quotes[1:]:
        result = result.unionByName(other, allowMissingColumns=True)
    return result


def all_quotes(book_a: DataFrame, book_b: DataFrame, aliases: DataFrame) -> DataFrame:
    """Both bookmakers' quotes as one relation (without the feed-specific ``rawData``)."""
    return union_quotes(fixture_quotes(book_a, aliases).drop("rawData"),
                        event_quotes(book_b, aliases).drop("rawData"))
