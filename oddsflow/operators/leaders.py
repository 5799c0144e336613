"""Which bookmaker moves its prices first, and how often and how soon the others follow."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oddsflow.functions.odds import two_positive_prices
from oddsflow.functions.time import utc_date
from oddsflow.operators.backtest import MARKET
from oddsflow.operators.history import OFFER_KEY, with_kickoff

LEAST_MOVE = 0.02


def price_steps(quotes: DataFrame) -> DataFrame:
    """Consecutive quotes of an offer in one market: ``market, source, at, next_at, change``.

    ``change`` is that of the first outcome's chance without the bookmaker's margin.
    """
    usable = with_kickoff(quotes).where(F.col("criteria").isNotNull() & two_positive_prices(F.col("odds")) & F.col("kickoff").isNotNull())
    chance = F.get("odds", 1) / (F.get("odds", 0) + F.get("odds", 1))
    series = Window.partitionBy(*OFFER_KEY, "market").orderBy("at")
    following = F.lead(F.struct("at", "chance")).over(series)
    return (usable.select(*OFFER_KEY, F.struct(*MARKET).alias("market"), F.col("captured_at").alias("at"), chance.alias("chance"))
            .dropDuplicates([*OFFER_KEY, "at"]).withColumn("next", following).where("next IS NOT NULL")
            .select("market", "source", "at", F.col("next.at").alias("next_at"), F.round(F.col("next.chance") - F.col("chance"), 9).alias("change")))


def price_leaders(quotes: DataFrame, least_move: float = LEAST_MOVE) -> DataFrame:
    """Per market code and moving source: cases in which another source was quoting, and those it followed.

    A move meets the step of each other offer that was under way at that time.  Steps are laid out by the
    days that they span, so a long-quoted market is not compared as a whole.
    """
    steps = price_steps(quotes)
    moves = steps.where(F.abs("change") >= least_move).select(
        "market", "source", F.col("next_at").alias("moved_at"), F.col("change").alias("move"), utc_date(F.col("next_at")).alias("day"))
    others = steps.select("market", F.col("source").alias("other"), "at", "next_at", "change",
                          F.explode(F.sequence(utc_date(F.col("at")), utc_date(F.col("next_at")))).alias("day"))
    cases = moves.join(others, ["market", "day"]).where("other <> source AND at <= moved_at AND next_at > moved_at")
    followed = (F.abs("change") >= least_move) & (F.signum("change") == F.signum("move"))
    delay = (F.unix_micros("next_at") - F.unix_micros("moved_at")) / 1e6
    return (cases.groupBy("market.criteria", "source")
            .agg(F.count(F.lit(1)).alias("cases"), F.count(F.when(followed, 1)).alias("followed"), F.avg(F.when(followed, delay)).alias("avg_delay_seconds"))
            .select("criteria", "source", "cases", "followed", (F.col("followed") / F.col("cases")).alias("follow_rate"), "avg_delay_seconds"))
