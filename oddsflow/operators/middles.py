"""Over and under bets at different bookmakers that can both win."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsflow.feeds import FIXTURE, feed_of
from oddsflow.functions.time import parse_instant

MATCH = ["participant1", "participant2", "kickoff", "criteria"]


def fixture_bet(option: Column) -> Column:
    """``(side, line, price)`` of an option named ``Over 2,5`` or ``Under 2.5``."""
    name = option["name"]["value"]
    number = F.regexp_extract(name, r"^(?:Over|Under) ([0-9]+(?:[.,][0-9]+)?)$", 1)
    return F.struct(F.substring_index(name, " ", 1).alias("side"), F.replace(number, F.lit(","), F.lit(".")).try_cast("double").alias("line"),
                    option["price"]["odds"].alias("price"))


def event_bet(outcome: Column) -> Column:
    return F.struct(outcome["englishLabel"].alias("side"), (outcome["line"] / 1000.0).alias("line"), (outcome["odds"] / 1000.0).alias("price"))


def over_under_offers(latest: DataFrame, source: str) -> DataFrame:
    """One bookmaker's latest offers (with ``rawData``) of an over and an under on one line."""
    fixture = feed_of(source) == FIXTURE
    bets = F.transform(F.col("rawData.options" if fixture else "rawData.outcomes"), fixture_bet if fixture else event_bet)
    pick = lambda side: F.get(F.filter("bets", lambda b: b["side"] == side), 0)
    good = lambda bet: F.coalesce(bet["price"] > 0, F.lit(False)) & bet["line"].isNotNull()
    return (latest.withColumn("bets", bets).where(F.size("bets") == 2).withColumn("over", pick("Over")).withColumn("under", pick("Under"))
            .withColumn("kickoff", parse_instant(F.col("startDate")))
            .where(good(F.col("over")) & good(F.col("under")) & (F.col("over.line") == F.col("under.line"))
                   & F.col("kickoff").isNotNull() & F.col("criteria").isNotNull())
            .select("source", F.col("matchId").alias("match_id"), F.col("betId").alias("bet_id"), *MATCH, F.col("over.line").alias("line"),
                    F.col("over.price").alias("over_price"), F.col("under.price").alias("under_price")))


def find_middles(offers: DataFrame) -> DataFrame:
    """Every over bet with each under bet of another source on the same match and market, where a whole
    number lies strictly between the two lines."""
    def side(name: str) -> DataFrame:
        return offers.select(*MATCH, *(F.col(c).alias(f"{name}_{c}") for c in ("source", "match_id", "bet_id", "line")), f"{name}_price")

    between = F.floor("over_line") + 1 < F.col("under_line")
    pairs = side("over").join(side("under"), MATCH).where((F.col("over_source") != F.col("under_source")) & between)
    return pairs.select("over_source", "over_match_id", "over_bet_id", "under_source", "under_match_id", "under_bet_id", *MATCH,
                        "over_line", "over_price", "under_line", "under_price", (1 / F.col("over_price") + 1 / F.col("under_price") - 1).alias("chance_needed"))
