"""Sure profits on home win, draw or away win, which the two-outcome rule of the crawl leaves out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsflow.feeds import FIXTURE
from oddsflow.functions.time import parse_instant
from oddsflow.operators import extract
from oddsflow.sources.payloads import is_detail

MATCH = ["participant1", "participant2", "kickoff"]
OUTCOMES = ("home", "draw", "away")


def three_prices(options: Column, names: tuple[Column, Column, Column]) -> Column:
    """Home, draw and away price of a market with exactly these three different options, all priced; else null."""
    def price_of(name: Column) -> Column:
        return F.get(F.filter(options, lambda o: o["name"] == name), 0)["price"]

    prices = list(map(price_of, names))
    good = (F.size(options) == 3) & (F.size(F.array_distinct(F.array(*names))) == 3)
    for price in prices:
        good = good & F.coalesce(price > 0, F.lit(False))
    return F.when(good, F.struct(*(price.alias(outcome) for price, outcome in zip(prices, OUTCOMES))))


def result_markets(parsed: DataFrame, feed: str) -> DataFrame:
    """Valid football details with their teams, kick-off and the options of each match-result market."""
    valid = extract.with_reason(parsed.where(is_detail()), feed).where(F.col("reason").isNull())
    if feed == FIXTURE:
        meta = F.col("doc.fixture")
        home, away = (F.get(meta["participants"], i)["name"]["value"] for i in (0, 1))
        start, sport = meta["startDate"], meta["sport"]["name"]["value"]
        named = F.filter(extract.fixture_markets(), lambda m: m["name"]["value"] == "Match Result")
        options = lambda m: F.transform(m["options"], lambda o: F.struct(o["name"]["value"].alias("name"), o["price"]["odds"].alias("price")))
    else:
        meta = extract.event_meta()
        home, away, start, sport = meta["homeName"], meta["awayName"], meta["start"], meta["sport"]
        named = F.filter(extract.event_markets(), lambda m: m["criterion"]["englishLabel"] == "Full Time")
        options = lambda m: F.transform(m["outcomes"], lambda o: F.struct(o["englishLabel"].alias("name"), (o["odds"] / 1000.0).alias("price")))
    return extract.football_only(valid, sport).select(
        "source", "payload_id", "captured_at", home.alias("participant1"), away.alias("participant2"), parse_instant(start).alias("kickoff"),
        F.transform(named, options).alias("markets"))


def result_prices(parsed: DataFrame, feed: str) -> DataFrame:
    """One bookmaker's latest match-result prices: ``(source, participant1, participant2, kickoff, prices)``.

    Options are told apart by name, not by place.  Of several such markets in a response the last counts.
    """
    names = (F.col("participant1"), F.lit("X"), F.col("participant2")) if feed == FIXTURE else (F.lit("1"), F.lit("X"), F.lit("2"))
    priced = F.filter(F.transform("markets", lambda options: three_prices(options, names)), lambda p: p.isNotNull())
    rows = (result_markets(parsed, feed).withColumn("priced", priced).withColumn("prices", F.get("priced", F.size("priced") - 1))
            .where("kickoff IS NOT NULL AND prices IS NOT NULL"))
    return rows.groupBy("source", *MATCH).agg(F.min_by("prices", F.struct(-F.unix_micros("captured_at"), "payload_id")).alias("prices"))


def result_arbitrage(prices: DataFrame) -> DataFrame:
    """Matches that several bookmakers price, with each outcome's best price, who has it, and the margin."""
    best = [F.min(F.struct((-F.col(f"prices.{o}")).alias("price"), "source")).alias(o) for o in OUTCOMES]
    rows = prices.groupBy(*MATCH).agg(F.count(F.lit(1)).alias("books"), *best).where("books > 1")
    price = [-F.col(f"{o}.price") for o in OUTCOMES]
    columns = [c for o, p in zip(OUTCOMES, price) for c in (p.alias(f"{o}_price"), F.col(f"{o}.source").alias(f"{o}_source"))]
    return rows.select(*MATCH, *columns, (100 * (1 - 1 / price[0] - 1 / price[1] - 1 / price[2])).alias("margin"))
