"""The whole cycle, one run per UTC day: crawl, normalise, pair, rank and export.

Stored responses are read as a stream.  Each micro-batch stores the raw offers of its detail
responses by day, sets aside those that cannot yield offers, and then runs the days it touched anew
from all their stored offers.  Late or split deliveries thus reopen only their own day, and quotes
never carry over from one day to another.

A batch that is repeated after a stop writes the same files again, and a day's results replace exactly
that day's.  Every day that was run holds at least one row or line, so a run without any opportunity
replaces an earlier result too.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsflow.feeds import EVENT, FIXTURE, feed_of
from oddsflow.functions.time import utc_date
from oddsflow.operators import extract
from oddsflow.operators.export import global_rank, pack_json_arrays
from oddsflow.operators.matching import OPPORTUNITY_COLUMNS, find_opportunities, mapped_only, rank_order
from oddsflow.operators.normalise import EVENT_SOURCE, FIXTURE_SOURCE, event_quotes, fixture_quotes, union_quotes
from oddsflow.schemas import MATCH_KEY, OPPORTUNITY_DDL, RAW_OFFER_A_DDL, RAW_OFFER_B_DDL
from oddsflow.session import fresh_run_dir
from oddsflow.sources import tables as T
from oddsflow.sources.payloads import feed_rows, parse_feed
from oddsflow.sources.sinks import MICROSECONDS, source_folder
from oddsflow.streaming.sources import payload_stream

SOURCES = (FIXTURE_SOURCE, EVENT_SOURCE)
RAW_DDL = {FIXTURE: RAW_OFFER_A_DDL, EVENT: RAW_OFFER_B_DDL}
ROWS_PER_LINE = 1000


def store_crawl(responses: DataFrame, work_root: str, batch: int) -> None:
    """Store the raw offers of detail responses per bookmaker and day, and the responses without any use."""
    for source in SOURCES:
        feed = feed_of(source)
        parsed = parse_feed(feed_rows(responses, source, "detail"), source).persist(StorageLevel.DISK_ONLY)
        bad = extract.with_reason(parsed, feed).where(F.col("reason").isNotNull())
        (bad.select("payload_id", "kind", "captured_at", "body", "reason")
         .write.mode("overwrite").parquet(os.path.join(source_folder(os.path.join(work_root, "quarantine"), source), f"batch={batch}")))
        offers = extract.fixture_offers(parsed, None) if feed == FIXTURE else extract.event_offers(parsed, None, None)
        (offers.withColumn("run_day", utc_date(F.col("captured_at"))).write.mode("overwrite").partitionBy("run_day")
         .option("timestampFormat", MICROSECONDS).json(os.path.join(source_folder(os.path.join(work_root, "raw"), source), f"batch={batch}")))
        parsed.unpersist()


def quotes_of_days(spark: SparkSession, aliases: DataFrame, work_root: str, days: list[dt.date]) -> DataFrame:
    """Mapped quotes from all stored raw offers of the days; a response delivered again counts once."""
    parts = []
    for source in SOURCES:
        feed = feed_of(source)
        raw = (spark.read.schema(f"{RAW_DDL[feed]}, captured_at TIMESTAMP, batch BIGINT, run_day DATE")
               .json(source_folder(os.path.join(work_root, "raw"), source))
               .where(F.col("run_day").isin(days)))
        quotes = mapped_only((fixture_quotes if feed == FIXTURE else event_quotes)(raw, aliases, source).drop("rawData"))
        parts.append(quotes.dropDuplicates(["payload_id", "betId"]))
    return union_quotes(*parts)


def run_days(spark: SparkSession, aliases: DataFrame, bookmakers: DataFrame, work_root: str, days: list[dt.date]) -> None:
    """Pair, rank and export each of the days from its stored raw offers, replacing these days' results only."""
    if not days:
        return
    found = find_opportunities(quotes_of_days(spark, aliases, work_root, days), bookmakers, ["run_day", *MATCH_KEY], ranked=False)
    every_day = spark.createDataFrame([(day,) for day in days], "run_day DATE")
    # Each day ends with a blank row.  Sorting goes through the rows twice, so they are kept for that.
    found = found.unionByName(every_day, allowMissingColumns=True).persist(StorageLevel.DISK_ONLY)
    ranked = global_rank(found, [F.col("run_day"), F.col("sport").isNull(), *rank_order()], by=["run_day"])
    found.unpersist()
    replace = {"partitionOverwriteMode": "dynamic"}
    (ranked.drop("rank").write.mode("overwrite").options(**replace).partitionBy("run_day").parquet(os.path.join(work_root, "snapshots")))
    packed = pack_json_arrays(ranked.where("sport IS NOT NULL"), OPPORTUNITY_COLUMNS, ROWS_PER_LINE, ["run_day"])
    (every_day.join(packed, "run_day", "left").select("run_day", F.coalesce("json", F.lit("[]")).alias("json"))
     .write.mode("overwrite").options(**replace).partitionBy("run_day").text(os.path.join(work_root, "exports")))


def run_cycle(spark: SparkSession, responses: DataFrame, aliases: DataFrame, bookmakers: DataFrame, work_root: str) -> None:
    """Take in every response that the stream ``responses`` has not delivered yet, and run the days they belong to."""
    def cycle(batch: DataFrame, batch_id: int) -> None:
        batch.persist(StorageLevel.DISK_ONLY)
        store_crawl(batch, work_root, batch_id)
        days = batch.where("kind = 'detail'").select(utc_date(F.col("captured_at")).alias("day")).distinct().collect()
        run_days(spark, aliases, bookmakers, work_root, sorted(row.day for row in days))
        batch.unpersist()

    query = (responses.writeStream.foreachBatch(cycle).option("checkpointLocation", os.path.join(work_root, "checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_days(spark: SparkSession, work_root: str) -> DataFrame:
    """The stored opportunities of every day that was run."""
    stored = spark.read.schema(f"{OPPORTUNITY_DDL}, run_day DATE").parquet(os.path.join(work_root, "snapshots"))
    return stored.where("sport IS NOT NULL").select("run_day", *OPPORTUNITY_COLUMNS)


def daily_crawl_cycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The opportunities that each day's crawl brought, from all stored responses."""
    work_root = fresh_run_dir(spark, "daily_crawl_cycle")
    # A pattern, since a stream does not take the path of a single file.
    responses = payload_stream(spark, T.table_path(tables_dir, "{api_payloads}"))
    run_cycle(spark, responses, T.market_aliases(spark, tables_dir), T.bookmakers(spark, tables_dir), work_root)
    return read_days(spark, work_root)
