"""First-time positive-margin alerts while offers land.

Every micro-batch is added to a stored quote history.  The markets it can have changed are
those that any of its offers belongs or ever belonged to; for these alone the sweep over
arrivals runs again, and markets that have had their alert stay silent.  A batch that is large
beside the history changes most markets: finding them would move more than it saves, so the
sweep then takes the whole history, from the batch's first arrival on: what stood before that
has been looked at with earlier batches.  The result is the same however the arrivals are cut
into batches.  A job keeps its threshold; another one needs a new work folder.

Three tables are kept: quotes in slices by fixture, and, in slices by team pairing, the offers
that ever belonged to a market and the alerts.  A small batch reads only the slices that hold its
own fixtures and the markets these can have changed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsflow.operators.alerts import first_alerts
from oddsflow.operators.history import OFFER_KEY
from oddsflow.schemas import MATCH_KEY
from oddsflow.session import reliable_checkpoint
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

FIXTURE, TEAMS = ["source", "matchId"], ["participant1", "participant2"]

QUOTE_DDL = ("participant1 STRING, participant2 STRING, line STRING, criteria STRING, source STRING, matchId STRING, "
             "betId STRING, odds ARRAY<DOUBLE>, captured_at TIMESTAMP, landed_at TIMESTAMP, slice INT")
MEMBER_DDL = ("participant1 STRING, participant2 STRING, line STRING, criteria STRING, source STRING, matchId STRING, "
              "betId STRING, slice INT")
ALERT_DDL = ("participant1 STRING, participant2 STRING, line STRING, criteria STRING, alert_at TIMESTAMP, "
             "arbitrage DOUBLE, sources ARRAY<STRING>, matchIds ARRAY<STRING>, slice INT")


def matching(rows: DataFrame, keys: DataFrame, names: list[str], how: str = "left_semi") -> DataFrame:
    """Rows with (or, as ``left_anti``, without) an equal in ``keys``; nulls equal nulls."""
    other = keys.select(*[F.col(n).alias(f"_{n}") for n in names])
    same = F.lit(True)
    for n in names:
        same = same & F.col(n).eqNullSafe(F.col(f"_{n}"))
    return rows.join(other, same, how)


def memberships(quotes: DataFrame) -> DataFrame:
    """The market and the offer of each mapped quote."""
    return sliced(quotes.where("criteria IS NOT NULL").select(*MATCH_KEY, *OFFER_KEY), TEAMS)


def market_members(quotes: DataFrame) -> DataFrame:
    """Each market with the offers that ever belonged to it."""
    return memberships(quotes).distinct()


def changed_alerts(landed: DataFrame, history: DataFrame, members: DataFrame, alerted: DataFrame,
                   threshold: float) -> DataFrame:
    """Alerts of the markets that the ``landed`` quotes can have changed."""
    offer, market = list(OFFER_KEY), list(MATCH_KEY)
    own = matching(same_slices(history, landed), landed, offer).where("criteria IS NOT NULL")
    touched = reliable_checkpoint(sliced(own.select(*market).distinct(), TEAMS))
    silent = matching(touched, same_slices(alerted, touched), market, "left_anti")
    offers = matching(same_slices(members, touched), silent, market).select(*offer).distinct()
    offers = reliable_checkpoint(sliced(offers, FIXTURE))
    found = first_alerts(matching(same_slices(history, offers), offers, offer), threshold)
    return matching(found, silent, market)


def first_arrival(landed: DataFrame) -> int | None:
    """When the first of the ``landed`` quotes arrived, in microseconds; null if that is unknown for any."""
    first = landed.agg(F.min(F.struct(F.unix_micros("landed_at").alias("at"))).alias("first")).first().first
    return first and first.at


def new_alerts(landed: DataFrame, history: DataFrame, members: DataFrame, alerted: DataFrame,
               threshold: float, small: bool = True) -> DataFrame:
    """Alerts that the ``landed`` quotes (already part of ``history`` and ``members``) give rise to."""
    if small:
        return sliced(changed_alerts(landed, history, members, alerted, threshold), TEAMS)
    found = first_alerts(history, threshold, first_arrival(landed))
    return sliced(matching(found, alerted, list(MATCH_KEY), "left_anti"), TEAMS)


def add_quotes(spark: SparkSession, quotes: DataFrame, batch_id: int, work_root: str, threshold: float = 0.0,
               batches_per_whole: int = BATCHES_PER_WHOLE, small_share: float = SMALL_SHARE) -> None:
    """Store one batch of quotes and the alerts it gives rise to.

    A batch that runs again sees the alerts of earlier batches only, and so gives its own once more.
    """
    history_root, member_root, alert_root = (os.path.join(work_root, t) for t in ("history", "members", "alerts"))
    add_batch(spark, sliced(quotes, FIXTURE), history_root, QUOTE_DDL, batch_id,
              lambda rows: rows.drop("batch").distinct(), batches_per_whole)
    landed = read_batch(spark, history_root, QUOTE_DDL, batch_id)
    add_batch(spark, memberships(landed), member_root, MEMBER_DDL, batch_id, market_members, batches_per_whole)
    earlier = read_rows(spark, alert_root, ALERT_DDL).where(F.col("batch") < batch_id)
    alerts = new_alerts(landed, read_rows(spark, history_root, QUOTE_DDL), read_rows(spark, member_root, MEMBER_DDL),
                        earlier, threshold, batch_share(spark, history_root, batch_id) <= small_share)
    add_batch(spark, alerts, alert_root, ALERT_DDL, batch_id, lambda rows: rows, batches_per_whole)


def run_alerts(spark: SparkSession, landing_root: str, aliases: DataFrame, work_root: str,
               threshold: float = 0.0) -> None:
    """Emit first-time alerts for every newly landed offer file."""
    quotes = quote_stream(spark, landing_root, aliases).select(
        *[F.col(c) for c in ("participant1", "participant2", "line", "criteria", "source")],
        F.col("matchId").cast("string").alias("matchId"), F.col("betId").cast("string").alias("betId"),
        F.col("odds").cast("array<double>").alias("odds"), "captured_at", "landed_at")
    (quotes.writeStream.foreachBatch(lambda batch, batch_id: add_quotes(spark, batch, batch_id, work_root, threshold))
     .option("checkpointLocation", os.path.join(work_root, "checkpoint")).trigger(availableNow=True)
     .start().awaitTermination())


def read_alerts(spark: SparkSession, work_root: str) -> DataFrame:
    """All alerts so far."""
    return read_rows(spark, os.path.join(work_root, "alerts"), ALERT_DDL).drop("batch", "slice")
