"""Validity-interval price history maintained incrementally as offer files land.

Two keyed tables are kept: every distinct crawl of every offer, and the versions derived from
them (one row per run of unchanged odds).  Each micro-batch adds its crawls and derives the
versions anew for just the offers in it, so a newer crawl with a changed price closes the open
version, and a late crawl takes its place by capture time.  Of an offer's versions those of
its newest batch hold.  Crawls are stored in slices by fixture, and a batch reads only the
slices of its own fixtures.  A repeated crawl is stored as it comes; versions count it once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oddsflow.operators.history import OFFER_KEY, crawls, odds_versions
from oddsflow.streaming.alerts import matching
from oddsflow.streaming.keyed_table import (
    BATCHES_PER_WHOLE,
    SMALL_SHARE,
    add_batch,
    batch_share,
    read_batch,
    read_rows,
    same_slices,
    sliced,
)
from oddsflow.streaming.sources import quote_stream

CRAWL_DDL = "source STRING, matchId STRING, betId STRING, captured_at TIMESTAMP, odds ARRAY<DOUBLE>, slice INT"
VERSION_COLUMNS = ["source", "matchId", "betId", "valid_from", "valid_to", "odds", "crawls"]
VERSION_DDL = ("source STRING, matchId STRING, betId STRING, valid_from TIMESTAMP, "
               "valid_to TIMESTAMP, odds ARRAY<DOUBLE>, crawls BIGINT")


FIXTURE = ["source", "matchId"]


def sliced_crawls(quotes: DataFrame) -> DataFrame:
    return sliced(crawls(quotes), FIXTURE)


def crawls_of_changed_offers(stored: DataFrame, touched: DataFrame, batch_id: int, small: bool) -> DataFrame:
    """The ``stored`` crawls of every offer in batch ``batch_id``, whose rows are ``touched``.

    A small batch is matched with the stored crawls before these move.  For a large one, each
    offer's crawls are brought together once, for this choice and for the versions after it.
    """
    if small:
        return matching(stored, touched, OFFER_KEY)
    # A whole copy of the table carries the number of its last batch, so all its offers count as changed.
    changed = F.max(F.col("batch") >= batch_id).over(Window.partitionBy(*OFFER_KEY))
    return stored.withColumn("_changed", changed).where("_changed")


def newest_versions(rows: DataFrame) -> DataFrame:
    newest = F.max("batch").over(Window.partitionBy(*OFFER_KEY))
    return rows.withColumn("_newest", newest).where(F.col("batch") == F.col("_newest")).select(*VERSION_COLUMNS)


def add_crawls(spark: SparkSession, quotes: DataFrame, batch_id: int, work_root: str,
               batches_per_whole: int = BATCHES_PER_WHOLE, small_share: float = SMALL_SHARE) -> None:
    """Store one batch of quotes and the new versions of its offers."""
    crawl_root, version_root = os.path.join(work_root, "crawls"), os.path.join(work_root, "versions")
    landed = sliced(quotes.select(*OFFER_KEY, "captured_at", "odds"), FIXTURE)
    add_batch(spark, landed, crawl_root, CRAWL_DDL, batch_id, sliced_crawls, batches_per_whole)
    touched = read_batch(spark, crawl_root, CRAWL_DDL, batch_id)
    small = batch_share(spark, crawl_root, batch_id) <= small_share
    seen = crawls_of_changed_offers(same_slices(read_rows(spark, crawl_root, CRAWL_DDL), touched), touched, batch_id, small)
    add_batch(spark, odds_versions(seen), version_root, VERSION_DDL, batch_id, newest_versions, batches_per_whole)


def run_history(spark: SparkSession, landing_root: str, aliases: DataFrame, work_root: str) -> None:
    """Fold every newly landed offer file into the price history."""
    query = (quote_stream(spark, landing_root, aliases)
             .writeStream.foreachBatch(lambda batch, batch_id: add_crawls(spark, batch, batch_id, work_root))
             .option("checkpointLocation", os.path.join(work_root, "checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_history(spark: SparkSession, work_root: str) -> DataFrame:
    return newest_versions(read_rows(spark, os.path.join(work_root, "versions"), VERSION_DDL))
