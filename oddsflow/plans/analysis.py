"""Named queries that combine both bookmakers' data: ``query(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsflow.feeds import feed_of
from oddsflow.operators import backtest, crosswalk, labels, leaders, middles, reports, results, sessions, value
from oddsflow.operators.aliases import alias_catalog
from oddsflow.operators.dimensions import map_markets
from oddsflow.operators.history import latest_per_offer
from oddsflow.operators.matching import group_quotes, mapped_only, score_pairs
from oddsflow.operators.normalise import EVENT_SOURCE, FIXTURE_SOURCE
from oddsflow.plans import queries
from oddsflow.session import fresh_run_dir
from oddsflow.sources import sinks
from oddsflow.sources import tables as T
from oddsflow.sources.payloads import feed_rows, parse_feed


def bookmaker_alias_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full alias catalog from all label entries, stored as a table that the pairing jobs and the
    alias audit read in place of ``market_aliases``."""
    root = fresh_run_dir(spark, "bookmaker_alias_catalog")
    details = os.path.join(root, "details")
    compiled = alias_catalog(T.read_table(spark, tables_dir, "alias_entries"))
    compiled.write.mode("overwrite").parquet(details)
    stored = spark.read.schema(compiled.schema).parquet(details)
    sinks.write_aliases(stored, os.path.join(root, "aliases"))
    return stored


def fixture_crosswalk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """book_a fixtures and book_b events of the same match."""
    return crosswalk.link_fixtures(reports.fixture_catalog(queries.offers(spark, tables_dir)), FIXTURE_SOURCE, EVENT_SOURCE)


def arbitrage_backtest(spark: SparkSession, tables_dir: str, stake: float = 100.0) -> DataFrame:
    """Per day, what staking on every sure-profit market would have earned and tied up."""
    return backtest.backtest(queries.quotes(spark, tables_dir), stake)


def labels_matched_by_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels of the two bookmakers that meet on the same matches, and how close their prices are."""
    latest = queries.latest_quotes(spark, tables_dir, carry=("label",))
    return labels.match_labels(latest, T.market_aliases(spark, tables_dir), FIXTURE_SOURCE, EVENT_SOURCE)


def alias_switch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pairs of offers a switch from ``market_aliases`` to the full catalog keeps, loses or gains."""
    # An offer's latest crawl is the same under both tables, so it is found once and then looked up in each.
    latest = queries.latest_quotes(spark, tables_dir, carry=("label",))

    def pairs(quotes: DataFrame, name: str) -> DataFrame:
        # The pairing keeps match ids; here each stands for the whole offer, and links are of no use.
        offer = mapped_only(quotes).withColumns({"matchId": F.to_json(F.struct("matchId", "betId")), "url": F.lit(None).cast("string")})
        ids = [F.from_json(F.get("matchIds", i), "matchId string, betId string").alias(s) for i, s in enumerate("ab")]
        return (score_pairs(group_quotes(offer))
                .select(*ids, F.col("criteria").alias(f"{name}_criteria"), F.col("arbitrage").alias(f"{name}_arbitrage"))
                .selectExpr("a.matchId AS a_match_id", "a.betId AS a_bet_id", "b.matchId AS b_match_id", "b.betId AS b_bet_id",
                            f"{name}_criteria", f"{name}_arbitrage"))

    key = ["a_match_id", "a_bet_id", "b_match_id", "b_bet_id"]
    catalog = alias_catalog(T.read_table(spark, tables_dir, "alias_entries"))
    both = pairs(latest, "old").join(pairs(map_markets(latest, catalog), "new"), key, "full")
    change = F.when(F.col("new_criteria").isNull(), "lost").when(F.col("old_criteria").isNull(), "gained").otherwise("kept")
    return both.select(*key, "old_criteria", "new_criteria", change.alias("change"), F.coalesce("old_arbitrage", "new_arbitrage").alias("arbitrage"))


def crawl_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each bookmaker's crawl was running, and how long it was down in between."""
    return sessions.crawl_sessions(queries.offers(spark, tables_dir))


def value_bets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bets that pay more than the other bookmaker's price without its margin.  The margin-free chances of
    all quotes are stored first."""
    path = os.path.join(fresh_run_dir(spark, "value_bets"), "fair_quotes")
    fair = value.fair_quotes(queries.latest_quotes(spark, tables_dir, carry=("startDate",)))
    fair.write.mode("overwrite").parquet(path)
    return value.value_bets(spark.read.schema(fair.schema).parquet(path))


def over_under_middles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Over and under bets at different bookmakers that can both win."""
    carry = ("startDate", "rawData")
    parts = [middles.over_under_offers(latest_per_offer(quotes, carry=carry), source)
             for quotes, source in ((queries.quotes_a(spark, tables_dir), FIXTURE_SOURCE), (queries.quotes_b(spark, tables_dir), EVENT_SOURCE))]
    return middles.find_middles(parts[0].unionByName(parts[1]))


def match_result_arbitrage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best home, draw and away price of every match that both bookmakers price, and their margin."""
    payloads = T.api_payloads(spark, tables_dir)
    parts = [results.result_prices(parse_feed(feed_rows(payloads, source, "detail"), source), feed_of(source)) for source in (FIXTURE_SOURCE, EVENT_SOURCE)]
    return results.result_arbitrage(parts[0].unionByName(parts[1]))


def price_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often and how soon the other bookmaker follows each bookmaker's price moves, per market code."""
    return leaders.price_leaders(queries.quotes(spark, tables_dir))
