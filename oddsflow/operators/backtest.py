"""What betting on every sure-profit market would have earned, and how much money it needed.

Prices stand from one crawl of an offer to the next.  A market is bet on once, at the first moment
when the best standing prices of two bookmakers leave a sure profit.  The stake is tied up until
kick-off.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oddsflow.functions.odds import two_positive_prices
from oddsflow.functions.time import utc_date
from oddsflow.operators.history import standing_quotes, with_kickoff
from oddsflow.session import reliable_checkpoint

MARKET = ["participant1", "participant2", "kickoff", "criteria", "line"]


def standing_prices(quotes: DataFrame) -> DataFrame:
    """Usable prices ``p1`` and ``p2`` per market with the time in which they stand, in microseconds."""
    usable = F.col("criteria").isNotNull() & two_positive_prices(F.col("odds")) & (F.col("valid_from") < F.col("kickoff"))
    return (standing_quotes(with_kickoff(quotes), [*MARKET, "odds"]).where(usable)
            .select(F.struct(*MARKET).alias("market"), "source", F.unix_micros("valid_from").alias("since"), F.unix_micros("valid_to").alias("until"),
                    F.get("odds", 0).alias("p1"), F.get("odds", 1).alias("p2")))


def could_pay(prices: DataFrame) -> DataFrame:
    """The prices of markets whose best prices ever would leave a profit; the others never can."""
    best = prices.groupBy("market").agg(F.max("p1").alias("best1"), F.max("p2").alias("best2"), F.min("source").alias("low"), F.max("source").alias("high"))
    return prices.join(best.where("low <> high AND 1 / best1 + 1 / best2 < 1").select("market"), "market", "left_semi")


class Standing:
    """A bookmaker's standing prices of one outcome, best first; outdated ones go when they come up."""

    def __init__(self):
        self.heap: list[tuple[float, float]] = []

    def add(self, price: float, until: float) -> None:
        heappush(self.heap, (-price, until))

    def best(self, now: int) -> float:
        while self.heap and self.heap[0][1] <= now:
            heappop(self.heap)
        return -self.heap[0][0] if self.heap else 0.0


def lowest_sum(books: dict[str, tuple[Standing, Standing]], now: int) -> float:
    """The least ``1 / p1 + 1 / p2`` over prices of two different bookmakers."""
    best = {source: [s.best(now) for s in sides] for source, sides in books.items()}
    return min((1 / p1 + 1 / q2 for a, (p1, _) in best.items() for b, (_, q2) in best.items() if a != b and p1 and q2), default=2.0)


def first_bets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(kickoff, at, total)`` of the first sure profit of each market.

    Rows ``(kickoff, market, source, since, until, p1, p2)`` come by market, then ``since``.  Only standing
    prices are held, never a market's history.
    """
    market, now, kickoff, done, books = None, None, None, False, {}

    def bet() -> list[tuple]:
        total = lowest_sum(books, now) if not done and books else 2.0
        return [(kickoff, now, total)] if round(total, 9) < 1 else []

    def packed(found: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(("kickoff", "at", "total"), f)) for f in found], pa.schema([("kickoff", pa.int64()), ("at", pa.int64()), ("total", pa.float64())]))

    for batch in batches:
        found = []
        for starts, key, source, since, until, p1, p2 in zip(*(c.to_pylist() for c in batch.columns)):
            if (key, since) != (market, now):
                hit = bet()
                found += hit
                done = key == market and (done or bool(hit))
                if key != market:
                    books = {}
                market, now, kickoff = key, since, starts
            if not done:
                sides = books.setdefault(source, (Standing(), Standing()))
                for side, price in zip(sides, (p1, p2)):
                    side.add(price, until if until is not None else float("inf"))
        yield packed(found)
    yield packed(bet())


def sure_bets(prices: DataFrame, stake: float = 100.0) -> DataFrame:
    """One row per market bet on, from standing prices: ``(at, kickoff, staked, profit)``, times in microseconds."""
    rows = could_pay(prices).select(
        F.unix_micros("market.kickoff").alias("kickoff"), F.to_json("market", {"ignoreNullFields": "false"}).alias("market"),
        "source", "since", "until", "p1", "p2")
    found = rows.repartition("market").sortWithinPartitions("market", "since").mapInArrow(first_bets, "kickoff bigint, at bigint, total double")
    return found.select("at", "kickoff", F.lit(stake).alias("staked"), (F.lit(stake) * (1 / F.col("total") - 1)).alias("profit"))


def backtest(quotes: DataFrame, stake: float = 100.0) -> DataFrame:
    """Per UTC day with a bet: ``bets``, ``staked``, ``profit``, and the most money tied up at any instant.

    The balance at midnight comes from daily totals, so each day is added up on its own.
    """
    # Markets are first chosen and then gone through, so the prices are kept for a second reading.
    prices = standing_prices(quotes).persist(StorageLevel.DISK_ONLY)
    bets = reliable_checkpoint(sure_bets(prices, stake))
    prices.unpersist()
    day_of = lambda micros: utc_date(F.timestamp_micros(micros))
    changes = bets.select(F.inline(F.array(F.struct(F.col("at"), F.col("staked").alias("change")), F.struct(F.col("kickoff").alias("at"), (-F.col("staked")).alias("change")))))
    changes = changes.groupBy("at").agg(F.sum("change").alias("change")).withColumn("day", day_of(F.col("at")))
    by_day = changes.groupBy("day").agg(F.sum("change").alias("total"))
    opening = by_day.select("day", F.coalesce(F.sum("total").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)).alias("opening"))
    midnight = by_day.select((F.unix_date("day").cast("bigint") * 86_400_000_000).alias("at"), F.lit(0.0).alias("change"), "day")
    running = F.sum("change").over(Window.partitionBy("day").orderBy("at").rangeBetween(Window.unboundedPreceding, 0))
    peaks = changes.unionByName(midnight).withColumn("running", running).groupBy("day").agg(F.max("running").alias("peak"))
    days = bets.groupBy(day_of(F.col("at")).alias("day")).agg(F.count(F.lit(1)).alias("bets"), F.sum("staked").alias("staked"), F.sum("profit").alias("profit"))
    return days.join(opening, "day").join(peaks, "day").select("day", "bets", "staked", "profit", (F.col("opening") + F.col("peak")).alias("peak_tied_up"))
