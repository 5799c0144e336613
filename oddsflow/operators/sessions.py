"""When each bookmaker's crawl was running, and how long it was down in between."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oddsflow.functions.time import seconds_between

GAP = dt.timedelta(hours=1)


def crawl_sessions(offers: DataFrame, gap: dt.timedelta = GAP) -> DataFrame:
    """One row per stretch of crawling in which rows follow each other by less than ``gap``.

    Time is cut into slots as long as the gap.  All rows of a slot belong to one session, so only the
    slots are put in order, never a bookmaker's rows.
    """
    slot = F.floor(F.unix_micros("captured_at") / F.lit(int(gap.total_seconds() * 1_000_000)))
    rows = offers.select("source", slot.alias("slot"), "matchId", "betId", "captured_at")
    slots = rows.groupBy("source", "slot").agg(F.min("captured_at").alias("first"), F.max("captured_at").alias("last"))
    in_order = Window.partitionBy("source").orderBy("slot")
    pause = F.col("first") - F.lag("last").over(in_order)
    starts = F.when(pause < F.lit(gap), 0).otherwise(1)
    slots = slots.withColumn("starts", starts).withColumn("session", F.sum("starts").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    times = slots.groupBy("source", "session").agg(F.min("first").alias("started_at"), F.max("last").alias("ended_at"))
    following = F.lead("started_at").over(Window.partitionBy("source").orderBy("session"))
    held = (rows.join(slots.select("source", "slot", "session"), ["source", "slot"])
            .groupBy("source", "session", "matchId", "betId").agg(F.lit(1).alias("one"))
            .groupBy("source", "session", "matchId").agg(F.count("one").alias("offers"))
            .groupBy("source", "session").agg(F.count(F.lit(1)).alias("fixtures"), F.sum("offers").alias("offers")))
    return (times.withColumn("down_seconds", seconds_between(following, F.col("ended_at"))).join(held, ["source", "session"])
            .select("source", "started_at", "ended_at", "fixtures", "offers", "down_seconds"))
