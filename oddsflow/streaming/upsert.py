"""A latest-quote table kept current as raw offer files land.

Each micro-batch adds its latest quote per offer to a keyed table; readers take the latest
capture of each offer.  A replayed batch, a late row with an older capture or an identical
repeat leaves the result unchanged.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from oddsflow.operators.history import LATEST_COLUMNS, latest_per_offer
from oddsflow.streaming.keyed_table import BATCHES_PER_WHOLE, add_batch, read_rows
from oddsflow.streaming.sources import quote_stream

LATEST_DDL = ("source STRING, matchId STRING, betId STRING, participant1 STRING, "
              "participant2 STRING, criteria STRING, line STRING, odds ARRAY<DOUBLE>, "
              "captured_at TIMESTAMP")


def latest_rows(quotes: DataFrame) -> DataFrame:
    return latest_per_offer(quotes).select(*LATEST_COLUMNS)


def run_upsert(spark: SparkSession, landing_root: str, aliases: DataFrame, work_root: str,
               batches_per_whole: int = BATCHES_PER_WHOLE) -> None:
    """Merge every newly landed offer file into the latest-quote table."""
    table = os.path.join(work_root, "latest")

    def merge(batch: DataFrame, batch_id: int) -> None:
        add_batch(spark, latest_rows(batch), table, LATEST_DDL, batch_id, latest_rows, batches_per_whole)

    query = (quote_stream(spark, landing_root, aliases).writeStream.foreachBatch(merge)
             .option("checkpointLocation", os.path.join(work_root, "checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_latest(spark: SparkSession, work_root: str) -> DataFrame:
    return latest_rows(read_rows(spark, os.path.join(work_root, "latest"), LATEST_DDL))
