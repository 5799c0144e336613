"""Prices without the bookmaker's margin, and bets that pay more than they are worth."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsflow.operators.backtest import MARKET
from oddsflow.operators.history import with_kickoff

STEPS = 30  # of Newton's method; each about doubles the right digits once close


def margin_exponent(first: Column, second: Column) -> Column:
    """The ``k`` for which ``first ** k + second ** k`` is 1; both lie between 0 and 1.

    The sum falls ever more slowly as ``k`` grows.  Newton's method therefore nears the answer from below,
    starting where the smaller chance alone gives one half.
    """
    log1, log2 = F.log(first), F.log(second)

    def step(k: Column, _: Column) -> Column:
        one, two = F.exp(k * log1), F.exp(k * log2)
        return k - (one + two - 1) / (one * log1 + two * log2)

    return F.aggregate(F.sequence(F.lit(1), F.lit(STEPS)), F.log(F.lit(0.5)) / F.least(log1, log2), step)


def fair_quotes(latest: DataFrame) -> DataFrame:
    """Current two-way quotes with a kick-off, and their chances ``fair1`` and ``fair2``, which sum to 1."""
    odds = [F.get("odds", 0), F.get("odds", 1)]
    usable = F.col("criteria").isNotNull() & (F.size("odds") == 2) & F.forall("odds", lambda o: F.coalesce(o > 1, F.lit(False)))
    rows = with_kickoff(latest).where(usable & F.col("kickoff").isNotNull()).withColumn("k", margin_exponent(1 / odds[0], 1 / odds[1]))
    first, second = F.pow(1 / odds[0], "k"), F.pow(1 / odds[1], "k")
    return rows.select("source", "matchId", "betId", *MARKET, "odds", (first / (first + second)).alias("fair1"), (second / (first + second)).alias("fair2"))


def value_bets(fair: DataFrame) -> DataFrame:
    """Quotes and outcomes that pay more than the other bookmakers' mean fair price.

    Sums per market and bookmaker are joined back, so a much-quoted market is never held together.
    """
    own = fair.groupBy(F.struct(*MARKET).alias("market"), "source").agg(F.sum("fair1").alias("own"), F.count(F.lit(1)).alias("n_own"))
    every = own.groupBy("market").agg(F.sum("own").alias("every"), F.sum("n_own").alias("n_every"))
    others = (own.join(every, "market").where("n_every > n_own")
              .select("market", "source", ((F.col("every") - F.col("own")) / (F.col("n_every") - F.col("n_own"))).alias("others1")))
    sides = F.array(*(F.struct(F.lit(i + 1).alias("outcome"), F.get("odds", i).alias("price"), chance.alias("chance"))
                      for i, chance in enumerate((F.col("others1"), 1 - F.col("others1")))))
    edge = F.col("price") * F.col("chance") - 1
    return (fair.withColumn("market", F.struct(*MARKET)).join(others, ["market", "source"])
            .select("source", "matchId", "betId", *MARKET, F.inline(sides))
            .withColumn("edge", edge).where(F.round("edge", 9) > 0)
            .select("source", "matchId", "betId", "outcome", *MARKET, "price", (1 / F.col("chance")).alias("fair_price"), "edge"))
