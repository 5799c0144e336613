"""Pairing every quote, as it lands, with the price then standing at the other bookmaker.

A quote's partner is the other bookmaker's latest quote of the same market captured by then.  Files land
in order, at most ``lateness`` after capture, so once later files are there a quote's partner can no
longer change.  Each micro-batch stores its quotes by capture day and then pairs just the stretch of time
that has become final, reading the days that it touches.  A batch that runs again after a stop writes the
same folders, so no row is lost or repeated, and no state is held between batches.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oddsflow.functions.odds import arbitrage_margin
from oddsflow.functions.time import utc_date
from oddsflow.operators.history import OFFER_KEY
from oddsflow.operators.normalise import EVENT_SOURCE, FIXTURE_SOURCE, event_quotes, fixture_quotes
from oddsflow.schemas import BOOK_A_OFFERS_DDL, BOOK_B_OFFERS_DDL, MATCH_KEY
from oddsflow.session import fresh_run_dir
from oddsflow.sources import tables as T
from oddsflow.streaming.incremental import path_exists

SOURCES = (FIXTURE_SOURCE, EVENT_SOURCE)
LATENESS, REACH = dt.timedelta(hours=72), dt.timedelta(hours=24)
QUOTE_DDL = ("source STRING, matchId STRING, betId STRING, captured_at TIMESTAMP, participant1 STRING, participant2 STRING, "
             "line STRING, criteria STRING, odds ARRAY<DOUBLE>")
PAIR_DDL = ("source STRING, matchId STRING, betId STRING, captured_at TIMESTAMP, participant1 STRING, participant2 STRING, "
            "line STRING, criteria STRING, other_match_id STRING, other_bet_id STRING, other_captured_at TIMESTAMP, arbitrage DOUBLE")


def with_partners(quotes: DataFrame, reach: dt.timedelta = REACH) -> DataFrame:
    """Each quote that has a partner, with the partner and the flagship margin of the two.

    Of several quotes captured at the same time the one with the smallest ids is the partner.  A market's quotes
    are brought together and sorted once, for all steps; there, repeated quotes are neighbours.
    """
    market = Window.partitionBy(*MATCH_KEY)
    together, ids = market.orderBy("captured_at", "source", "matchId", "betId"), F.struct("captured_at", "source", "matchId", "betId")
    once = (quotes.withColumn("before", F.lag(ids).over(together)).where(~F.col("before").eqNullSafe(ids))
            .withColumn("leads", ~F.struct("before.captured_at", "before.source").eqNullSafe(F.struct("captured_at", "source"))))
    so_far = market.orderBy("captured_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    own = F.when(F.col("leads"), F.struct("captured_at", "matchId", "betId", "odds"))
    latest = [F.max(F.when(F.col("source") == source, own)).over(so_far) for source in SOURCES]
    first = F.col("source") == SOURCES[0]
    rows = (once.withColumn("other", F.when(first, latest[1]).otherwise(latest[0]))
            .where(F.col("other.captured_at") >= F.col("captured_at") - F.lit(reach)))
    margin = F.when(first, arbitrage_margin(F.col("odds"), F.col("other.odds"))).otherwise(arbitrage_margin(F.col("other.odds"), F.col("odds")))
    return rows.select(*OFFER_KEY, "captured_at", *MATCH_KEY, F.col("other.matchId").alias("other_match_id"), F.col("other.betId").alias("other_bet_id"),
                       F.col("other.captured_at").alias("other_captured_at"), margin.alias("arbitrage"))


def final_until(spark: SparkSession, work_root: str, batch: int, lateness: dt.timedelta) -> dt.datetime | None:
    """The capture time before which no quote can land after the given batch."""
    marks = spark.read.schema("landed_at TIMESTAMP, batch BIGINT").parquet(os.path.join(work_root, "marks")).where(F.col("batch") <= batch)
    return marks.agg(F.max("landed_at") - F.lit(lateness)).first()[0]


def pair_between(spark: SparkSession, work_root: str, batch: int, since: dt.datetime | None, until: dt.datetime | None, reach: dt.timedelta) -> None:
    """Store the pairs of quotes captured from ``since`` to before ``until`` as those of ``batch``."""
    quotes = spark.read.schema(f"{QUOTE_DDL}, batch BIGINT, day DATE").parquet(os.path.join(work_root, "quotes")).drop("batch")
    if until is not None:
        quotes = quotes.where((F.col("day") <= utc_date(F.lit(until))) & (F.col("captured_at") < F.lit(until)))
    if since is not None:
        quotes = quotes.where((F.col("day") >= utc_date(F.lit(since - reach))) & (F.col("captured_at") >= F.lit(since - reach)))
    pairs = with_partners(quotes, reach)
    (pairs if since is None else pairs.where(F.col("captured_at") >= F.lit(since))).write.mode("overwrite").parquet(
        os.path.join(work_root, "pairs", f"batch={batch}"))


def run_pairing(spark: SparkSession, quotes: DataFrame, work_root: str, lateness: dt.timedelta = LATENESS, reach: dt.timedelta = REACH) -> None:
    """Take in every quote that the stream ``quotes`` has not delivered yet, and emit the pairs that are final."""
    on_time = (F.col("landed_at") - F.col("captured_at") <= F.lit(lateness)) & F.col("criteria").isNotNull()

    def pair(batch: DataFrame, batch_id: int) -> None:
        kept = batch.where(on_time).select(*OFFER_KEY, "captured_at", *MATCH_KEY, "odds", utc_date(F.col("captured_at")).alias("day"))
        kept.write.mode("overwrite").partitionBy("day").parquet(os.path.join(work_root, "quotes", f"batch={batch_id}"))
        batch.agg(F.max("landed_at").alias("landed_at")).write.mode("overwrite").parquet(os.path.join(work_root, "marks", f"batch={batch_id}"))
        until = final_until(spark, work_root, batch_id, lateness)
        if until is not None:
            pair_between(spark, work_root, batch_id, final_until(spark, work_root, batch_id - 1, lateness), until, reach)

    (quotes.writeStream.foreachBatch(pair).option("checkpointLocation", os.path.join(work_root, "checkpoint"))
     .trigger(availableNow=True).start().awaitTermination())


def finish(spark: SparkSession, work_root: str, lateness: dt.timedelta = LATENESS, reach: dt.timedelta = REACH) -> None:
    """Emit the remaining pairs once no more quotes will land.  Calling it again changes nothing."""
    last = 2**62
    if path_exists(spark, os.path.join(work_root, "quotes")):
        pair_between(spark, work_root, last, final_until(spark, work_root, last, lateness), None, reach)


def read_pairs(spark: SparkSession, work_root: str) -> DataFrame:
    """All pairs emitted so far."""
    path = os.path.join(work_root, "pairs")
    return spark.read.schema(f"{PAIR_DDL}, batch BIGINT").parquet(path).drop("batch") if path_exists(spark, path) else spark.createDataFrame([], PAIR_DDL)


def landing_quotes(offers_a: DataFrame, offers_b: DataFrame, aliases: DataFrame) -> DataFrame:
    """Both bookmakers' offers, streamed or stored, as one relation of quotes."""
    return fixture_quotes(offers_a, aliases).drop("rawData").unionByName(event_quotes(offers_b, aliases).drop("rawData"), allowMissingColumns=True)


def stream_quote_pairing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored quote with the price that stood at the other bookmaker when it was captured."""
    work_root = fresh_run_dir(spark, "stream_quote_pairing")
    # Patterns, since a stream does not take the path of a single file.
    offers = [spark.readStream.schema(ddl).parquet(T.table_path(tables_dir, name))
              for ddl, name in ((BOOK_A_OFFERS_DDL, "{book_a_offers}"), (BOOK_B_OFFERS_DDL, "{book_b_offers}"))]
    run_pairing(spark, landing_quotes(*offers, T.market_aliases(spark, tables_dir)), work_root)
    finish(spark, work_root)
    return read_pairs(spark, work_root)
