"""Quotes over time: latest crawl per offer, price movement, validity intervals.

An offer is ``(source, matchId, betId)``; each crawl of it has a ``captured_at``.
Late-landing rows take their place by capture time, never by arrival.

"Latest per offer" is an aggregation (max of a struct led by ``captured_at``)
rather than a ranking window, so it combines map-side and a heavily re-crawled
offer never funnels all its rows through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oddsflow.functions.time import parse_instant

OFFER_KEY = ["source", "matchId", "betId"]
LATEST_COLUMNS = ["source", "matchId", "betId", "participant1", "participant2", "criteria",
                  "line", "odds", "captured_at"]


def latest_per_offer(quotes: DataFrame, as_of=None, carry: tuple[str, ...] = ()) -> DataFrame:
    """The most recent crawl of every offer.

    ``as_of`` (a timestamp literal or Column) hides crawls captured after it.
    Rows with equal key and ``captured_at`` are identical copies, so which one
    wins a tie does not matter; ties resolve deterministically anyway.
    """
    if as_of is not None:
        quotes = quotes.where(F.col("captured_at") <= as_of)
    payload = ["captured_at", "participant1", "participant2", "criteria", "line", "odds",
               *[c for c in carry if c not in LATEST_COLUMNS]]
    latest = quotes.groupBy(*OFFER_KEY).agg(F.max(F.struct(*payload)).alias("q"))
    return latest.select(*OFFER_KEY, *[F.col(f"q.{c}").alias(c) for c in payload])


def crawls(quotes: DataFrame) -> DataFrame:
    """One row per offer and capture time (identical repeated rows count once)."""
    return (quotes.groupBy(*OFFER_KEY, "captured_at")
            .agg(F.min("odds").alias("odds")))


def standing_quotes(quotes: DataFrame, columns: list[str]) -> DataFrame:
    """Each crawl of an offer with the time in which it stands: ``[valid_from, valid_to)``.

    ``valid_to`` is the offer's next crawl, null for its latest one.  Of rows with equal
    ``captured_at`` the one with the smallest ``columns`` counts.
    """
    # Each offer is brought together and sorted once; a crawl's smallest row comes last, before the next crawl.
    rows = quotes.select(*OFFER_KEY, "captured_at", F.struct(*columns).alias("q"))
    in_order = Window.partitionBy(*OFFER_KEY).orderBy("captured_at", F.desc("q"))
    rows = rows.withColumn("next", F.lead(F.struct("captured_at")).over(in_order))
    return (rows.where(F.col("next").isNull() | ~F.col("next.captured_at").eqNullSafe(F.col("captured_at")))
            .select(*OFFER_KEY, F.col("captured_at").alias("valid_from"), F.col("next.captured_at").alias("valid_to"),
                    *(F.col(f"q.{c}").alias(c) for c in columns)))


def _offer_window() -> Window:
    return Window.partitionBy(*OFFER_KEY).orderBy("captured_at")


def odds_changed(current, previous):
    """Arrays differ element by element (nulls equal, length matters)."""
    return ~current.eqNullSafe(previous)


def odds_movement(quotes: DataFrame) -> DataFrame:
    """Per offer: crawl count, first and last capture and prices, number of price changes."""
    seq = crawls(quotes).withColumn("prev_odds", F.lag("odds").over(_offer_window()))
    seq = seq.withColumn("is_first", F.row_number().over(_offer_window()) == 1)
    changed = F.when(~F.col("is_first") & odds_changed(F.col("odds"), F.col("prev_odds")), 1)
    return seq.groupBy(*OFFER_KEY).agg(
        F.count(F.lit(1)).alias("crawls"),
        F.min("captured_at").alias("first_captured"),
        F.max("captured_at").alias("last_captured"),
        F.min(F.struct("captured_at", "odds")).odds.alias("first_odds"),
        F.max(F.struct("captured_at", "odds")).odds.alias("last_odds"),
        F.coalesce(F.sum(changed), F.lit(0)).cast("bigint").alias("changes"))


def steam_moves(quotes: DataFrame, drop: float = 0.10) -> DataFrame:
    """Sharp price drops between consecutive crawls of one offer, per outcome position."""
    seq = crawls(quotes).withColumn("prev_odds", F.lag("odds").over(_offer_window()))
    seq = seq.where(F.col("prev_odds").isNotNull() & F.col("odds").isNotNull())
    positions = F.array(*[
        F.struct(F.lit(i + 1).alias("outcome"),
                 F.get("prev_odds", i).alias("prev_price"),
                 F.get("odds", i).alias("price"))
        for i in range(2)])
    per_outcome = seq.select(*OFFER_KEY, "captured_at", F.inline(positions))
    valid = (F.col("prev_price").isNotNull() & (F.col("prev_price") > 0)
             & F.col("price").isNotNull() & (F.col("price") > 0))
    change = F.col("price") / F.col("prev_price") - F.lit(1.0)
    return (per_outcome.where(valid).withColumn("change", change)
            .where(F.col("change") <= F.lit(-drop))
            .select(*OFFER_KEY, "captured_at", "outcome", "prev_price", "price", "change"))


def odds_versions(quotes: DataFrame) -> DataFrame:
    """Validity intervals of each offer's prices: one row per run of unchanged odds.

    A price that returns to an earlier value starts a new version.  ``valid_to``
    is the first capture of the next version, null for the current one.
    """
    w = _offer_window()
    seq = crawls(quotes).withColumn("prev_odds", F.lag("odds").over(w))
    seq = seq.withColumn("rn", F.row_number().over(w))
    starts = F.when((F.col("rn") == 1) | odds_changed(F.col("odds"), F.col("prev_odds")), 1).otherwise(0)
    seq = seq.withColumn("version", F.sum(starts).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    versions = seq.groupBy(*OFFER_KEY, "version").agg(
        F.min("captured_at").alias("valid_from"),
        F.count(F.lit(1)).alias("crawls"),
        F.min(F.struct("captured_at", "odds")).odds.alias("odds"))
    nxt = Window.partitionBy(*OFFER_KEY).orderBy("version")
    return versions.select(*OFFER_KEY, "valid_from",
                           F.lead("valid_from").over(nxt).alias("valid_to"),
                           "odds", "crawls")


def kickoff_changes(offers: DataFrame) -> DataFrame:
    """Fixtures whose non-null announced kick-off text took more than one value.

    ``offers`` has ``source``, ``matchId`` (text), ``startDate`` and ``captured_at``.
    The distinct values per fixture are few, so the final per-fixture list is
    bounded by the output itself.
    """
    per_value = (offers.where(F.col("startDate").isNotNull())
                 .groupBy("source", "matchId", "startDate")
                 .agg(F.min("captured_at").alias("first_cap"),
                      F.max("captured_at").alias("last_cap")))
    per_fixture = per_value.groupBy("source", "matchId").agg(
        F.count(F.lit(1)).alias("values"),
        F.array_sort(F.collect_list(F.struct("first_cap", "startDate", "last_cap"))).alias("seen"))
    last_cap = F.array_max(F.transform("seen", lambda x: x["last_cap"]))
    return (per_fixture.where(F.col("values") > 1).select(
        "source", "matchId",
        F.transform("seen", lambda x: x["startDate"]).alias("start_dates"),
        F.get("seen", 0)["startDate"].alias("first_start"),
        F.array_min(F.transform(F.filter("seen", lambda x: x["last_cap"] == last_cap),
                                lambda x: x["startDate"])).alias("last_start")))


def with_kickoff(quotes: DataFrame) -> DataFrame:
    """Add ``kickoff``: ``startDate`` parsed as an ISO-8601 instant (null if unparsable)."""
    return quotes.withColumn("kickoff", parse_instant(F.col("startDate")))
