"""Price comparison across bookmakers: best prices, aligned arbitrage, stakes, margins.

These operators fix the flagship margin's weakness (it mixes prices of one
outcome) by comparing prices position by position.  Every grouping keeps
constant-size aggregates or lists bounded by the number of bookmakers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oddsflow.functions.odds import overround, two_positive_prices

MARKET_KEY = ["participant1", "participant2", "criteria", "line"]


def two_way_quotes(quotes: DataFrame) -> DataFrame:
    """Quotes with a market and exactly two positive prices."""
    return quotes.where(F.col("criteria").isNotNull() & two_positive_prices(F.col("odds")))


def outcome_prices(quotes: DataFrame) -> DataFrame:
    """One row per quote and outcome position (1 or 2) with its price."""
    positions = F.array(*[F.struct(F.lit(i + 1).alias("outcome"), F.get("odds", i).alias("price"))
                          for i in range(2)])
    return quotes.select(*MARKET_KEY, "source", F.inline(positions))


def best_price_per_outcome(quotes: DataFrame) -> DataFrame:
    """Best price per market and outcome position, who offers it, and market depth.

    Ties on price go to the smallest source.  Aggregates first per source, then
    per outcome, so the list of quoting sources is bounded by the bookmakers.
    """
    per_source = (outcome_prices(two_way_quotes(quotes))
                  .groupBy(*MARKET_KEY, "outcome", "source")
                  .agg(F.max("price").alias("price"), F.count(F.lit(1)).alias("quotes")))
    best = F.min(F.struct((-F.col("price")).alias("neg_price"), F.col("source")))
    per_outcome = per_source.groupBy(*MARKET_KEY, "outcome").agg(
        best.alias("best"),
        F.count(F.lit(1)).alias("books"),
        F.sum("quotes").alias("quotes"),
        F.array_sort(F.collect_list("source")).alias("quoting_sources"))
    return per_outcome.select(
        *MARKET_KEY, "outcome",
        (-F.col("best.neg_price")).alias("best_price"),
        F.col("best.source").alias("best_source"),
        F.col("books").cast("bigint").alias("books"),
        F.col("quotes").cast("bigint").alias("quotes"),
        "quoting_sources")


def aligned_arbitrage(best: DataFrame) -> DataFrame:
    """Arbitrage from the best price of each outcome, for markets quoted by two or more sources.

    ``margin = 100 * (1 - implied)`` and ``roi = 100 * (1 / implied - 1)``, the
    return on total stake; positive ``roi`` is a sure profit.  ``[2.2, 1.7]``
    against ``[1.8, 2.1]`` gives prices 2.2 and 2.1 and margin 6.926407.
    """
    def pick(outcome: int, field: str):
        return F.max(F.when(F.col("outcome") == outcome, F.col(field)))

    markets = best.groupBy(*MARKET_KEY).agg(
        F.max("books").alias("books"),
        pick(1, "best_price").alias("price1"), pick(1, "best_source").alias("source1"),
        pick(2, "best_price").alias("price2"), pick(2, "best_source").alias("source2"))
    implied = F.lit(1.0) / F.col("price1") + F.lit(1.0) / F.col("price2")
    return (markets.where(F.col("books") >= 2)
            .withColumn("implied", implied)
            .withColumn("margin", F.lit(100.0) * (F.lit(1.0) - F.col("implied")))
            .withColumn("roi", F.lit(100.0) * (F.lit(1.0) / F.col("implied") - F.lit(1.0)))
            .select(*MARKET_KEY, "price1", "source1", "price2", "source2", "implied",
                    "margin", "roi")
            .orderBy(F.col("roi").desc_nulls_last(), *[F.col(k).asc_nulls_first() for k in MARKET_KEY]))


def arbitrage_stakes(aligned: DataFrame, total_stake: float = 100.0) -> DataFrame:
    """Split ``total_stake`` over both outcomes of each sure-profit market so either result pays the same."""
    t = F.lit(float(total_stake))
    return (aligned.where(F.col("implied") < 1).select(
        *MARKET_KEY,
        "source1", (t * (F.lit(1.0) / F.col("price1")) / F.col("implied")).alias("stake1"),
        "source2", (t * (F.lit(1.0) / F.col("price2")) / F.col("implied")).alias("stake2"),
        (t / F.col("implied")).alias("payout"),
        (t / F.col("implied") - t).alias("profit")))


def best_price_share(best: DataFrame) -> DataFrame:
    """How often each bookmaker holds the best price on contested outcomes, per market code."""
    contested = best.where(F.col("books") >= 2)
    per_source = contested.select("criteria", "best_source",
                                  F.explode("quoting_sources").alias("source"))
    return (per_source.groupBy("criteria", "source").agg(
        F.count(F.lit(1)).alias("contested"),
        F.count(F.when(F.col("source") == F.col("best_source"), 1)).alias("wins"))
        .withColumn("share", F.col("wins") / F.col("contested")))


def bookmaker_overround(quotes: DataFrame) -> DataFrame:
    """Per bookmaker and market code: the built-in margin of its two-way quotes."""
    q = quotes.where(two_positive_prices(F.col("odds"))).withColumn("overround", overround(F.col("odds")))
    return q.groupBy("source", "criteria").agg(
        F.count(F.lit(1)).alias("quotes"),
        F.avg("overround").alias("avg_overround"),
        F.min("overround").alias("min_overround"),
        F.max("overround").alias("max_overround"))


def both_two_way(opportunities: DataFrame) -> DataFrame:
    """Opportunities whose two odds arrays each hold exactly two positive prices."""
    a, b = F.get("grouped_odds", 0), F.get("grouped_odds", 1)
    return opportunities.where(two_positive_prices(a) & two_positive_prices(b))


def price_gap_by_market(opportunities: DataFrame) -> DataFrame:
    """Mean and largest gap between the two bookmakers' implied probabilities, per market code."""
    a, b = F.get("grouped_odds", 0), F.get("grouped_odds", 1)
    gap = (F.abs(F.lit(1.0) / F.get(a, 0) - F.lit(1.0) / F.get(b, 0))
           + F.abs(F.lit(1.0) / F.get(a, 1) - F.lit(1.0) / F.get(b, 1))) / F.lit(2.0)
    return (both_two_way(opportunities).withColumn("gap", gap)
            .groupBy("criteria").agg(F.count(F.lit(1)).alias("pairs"),
                                     F.avg("gap").alias("avg_gap"),
                                     F.max("gap").alias("max_gap")))


def favourite_disagreement(opportunities: DataFrame) -> DataFrame:
    """Paired markets where the two bookmakers make different outcomes the favourite."""
    a, b = F.get("grouped_odds", 0), F.get("grouped_odds", 1)

    def favourite(arr):
        return (F.when(F.get(arr, 0) < F.get(arr, 1), F.lit(1))
                .when(F.get(arr, 1) < F.get(arr, 0), F.lit(2)))

    aligned = F.lit(100.0) * (F.lit(1.0) - (
        F.lit(1.0) / F.greatest(F.get(a, 0), F.get(b, 0))
        + F.lit(1.0) / F.greatest(F.get(a, 1), F.get(b, 1))))
    return (both_two_way(opportunities)
            .withColumn("fav_first", favourite(a)).withColumn("fav_second", favourite(b))
            .where(F.col("fav_first").isNotNull() & F.col("fav_second").isNotNull()
                   & (F.col("fav_first") != F.col("fav_second")))
            .select("participant1", "participant2", "line", "criteria", "fav_first",
                    "fav_second", "arbitrage", aligned.alias("aligned_margin")))


def top_per_market(opportunities: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` best opportunities per market code.

    ``row_number() <= k`` lets Spark insert a partial per-partition top-k before
    the shuffle, so a market code holding most opportunities stays cheap.
    """
    w = Window.partitionBy("criteria").orderBy(
        F.col("arbitrage").desc(), F.col("participant1").asc_nulls_first(),
        F.col("participant2").asc_nulls_first(), F.col("line").asc_nulls_first())
    return (opportunities.where(F.col("arbitrage").isNotNull())
            .withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("criteria", "rank", "participant1", "participant2", "line", "sources",
                    "matchIds", "grouped_odds", "arbitrage"))


def margin_distribution(opportunities: DataFrame) -> DataFrame:
    """Opportunities per market code in one-point margin buckets (``floor``)."""
    return (opportunities.withColumn("bucket", F.floor("arbitrage").cast("bigint"))
            .groupBy("criteria", "bucket").agg(
                F.count(F.lit(1)).alias("opportunities"),
                F.count(F.when(F.col("arbitrage") > 0, 1)).alias("positive")))


def margin_quantiles(opportunities: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile margins per market code (one pass, bounded memory)."""
    q = F.percentile_approx("arbitrage", [0.1, 0.5, 0.9], accuracy)
    return (opportunities.where(F.col("arbitrage").isNotNull())
            .groupBy("criteria").agg(F.count(F.lit(1)).alias("n"), q.alias("p"))
            .select("criteria", "n", F.get("p", 0).alias("p10"), F.get("p", 1).alias("p50"),
                    F.get("p", 2).alias("p90")))
