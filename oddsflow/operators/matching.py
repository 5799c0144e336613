"""Pair quotes across bookmakers, score the arbitrage margin and rank.

A market qualifies when its group (by default participant1, participant2, line,
criteria; nulls equal) holds exactly two quotes from two different sources.

The grouping never collects a group's quotes into a list.  It keeps three
constant-size aggregates per group: the quote count, the smallest and the
largest quote (structs ordered by source first).  For a qualifying group these
two extremes *are* its two quotes, in source order.  Because each aggregate is
constant-size, Spark combines them map-side before the shuffle, so a hot key
(one fixture holding a third of all rows, say) reaches the reducer as one
partial row per map task instead of millions of quotes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsflow.functions.odds import arbitrage_margin
from oddsflow.operators.dimensions import with_event_url
from oddsflow.schemas import MATCH_KEY

SPORT = "Football"

OPPORTUNITY_COLUMNS = ["participant1", "participant2", "line", "criteria", "grouped_odds",
                       "sources", "matchIds", "urls", "arbitrage", "sport"]


def mapped_only(quotes: DataFrame) -> DataFrame:
    """Drop quotes with no canonical market."""
    return quotes.where(F.col("criteria").isNotNull())


def group_quotes(quotes: DataFrame, key: Sequence[str] = MATCH_KEY) -> DataFrame:
    """Per group: ``n`` quotes, and the ``first``/``last`` quote by source order.

    ``quotes`` needs ``source``, ``matchId``, ``odds`` and ``url`` besides the key.
    """
    quote = F.struct("source", "matchId", "odds", "url")
    return quotes.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n"),
        F.min(quote).alias("first"),
        F.max(quote).alias("last"))


def qualifies(groups: DataFrame) -> Column:
    """Exactly two quotes, from two different sources."""
    return (F.col("n") == 2) & ~F.col("first.source").eqNullSafe(F.col("last.source"))


def score_pairs(groups: DataFrame, key: Sequence[str] = MATCH_KEY,
                sport: str = SPORT) -> DataFrame:
    """Turn qualifying groups into opportunities with parallel arrays and a margin."""
    kept = groups.where(qualifies(groups))
    return kept.select(
        *key,
        F.array("first.odds", "last.odds").alias("grouped_odds"),
        F.array("first.source", "last.source").alias("sources"),
        F.array("first.matchId", "last.matchId").alias("matchIds"),
        F.array("first.url", "last.url").alias("urls"),
        arbitrage_margin(F.col("first.odds"), F.col("last.odds")).alias("arbitrage"),
        F.lit(sport).alias("sport"))


def rank_order(key: Sequence[str] = MATCH_KEY) -> list[Column]:
    """Margin descending with nulls last, then the key ascending (nulls first)."""
    return [F.col("arbitrage").desc_nulls_last(), *[F.col(k).asc_nulls_first() for k in key]]


def rank_by_margin(opportunities: DataFrame, key: Sequence[str] = MATCH_KEY) -> DataFrame:
    """Sort opportunities best first; negative margins are kept."""
    return opportunities.orderBy(*rank_order(key))


def find_opportunities(quotes: DataFrame, bookmakers: DataFrame,
                       key: Sequence[str] = MATCH_KEY, ranked: bool = True) -> DataFrame:
    """The flagship: mapped quotes -> links -> groups -> qualifying pairs -> margin -> rank."""
    linked = with_event_url(mapped_only(quotes), bookmakers)
    scored = score_pairs(group_quotes(linked, key), key)
    return rank_by_margin(scored, key) if ranked else scored
