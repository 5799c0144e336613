"""Hourly quote counts in event time, tolerating late files up to a lateness limit.

A row counts only if it landed within ``lateness`` of its capture.  The stream
carries a watermark on ``captured_at`` with the same delay.  Because files are
consumed in arrival order, a counted row is never behind the watermark when it
arrives (its capture is at least its arrival minus the limit), and once the
watermark passes an hour's end no counted row can still fall into that hour;
so each window is emitted exactly once, when it can no longer change, and the
result does not depend on how arrivals are split into batches.

Distinct fixtures per window come from two chained stateful aggregations (per
window and fixture, then per window), which keep constant-size state per key.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsflow.streaming.sources import arrival_stream

WINDOW_DDL = "source STRING, window_start TIMESTAMP, quotes BIGINT, fixtures BIGINT"


def hourly_counts(arrivals: DataFrame, lateness_hours: int = 72) -> DataFrame:
    """Per bookmaker and UTC hour of capture: quotes counted and distinct fixtures."""
    limit_micros = lateness_hours * 3_600_000_000
    on_time = arrivals.where(
        F.unix_micros("landed_at") - F.unix_micros("captured_at") <= F.lit(limit_micros))
    per_fixture = (on_time.withWatermark("captured_at", f"{lateness_hours} hours")
                   .groupBy("source", F.window("captured_at", "1 hour").alias("window"), "matchId")
                   .agg(F.count(F.lit(1)).alias("rows")))
    per_window = (per_fixture
                  .groupBy("source", F.window(F.window_time("window"), "1 hour").alias("hour"))
                  .agg(F.sum("rows").alias("quotes"), F.count(F.lit(1)).alias("fixtures")))
    return per_window.select("source", F.col("hour.start").alias("window_start"),
                             F.col("quotes").cast("bigint"), F.col("fixtures").cast("bigint"))


def run_hourly_counts(spark: SparkSession, landing_root: str, work_root: str,
                      lateness_hours: int = 72) -> None:
    """Drain newly landed offers; append every hour window that has closed."""
    counts = hourly_counts(arrival_stream(spark, landing_root), lateness_hours)
    query = (counts.writeStream.outputMode("append").format("parquet")
             .option("path", os.path.join(work_root, "hourly"))
             .option("checkpointLocation", os.path.join(work_root, "checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_hourly_counts(spark: SparkSession, work_root: str) -> DataFrame:
    return spark.read.schema(WINDOW_DDL).parquet(os.path.join(work_root, "hourly"))
