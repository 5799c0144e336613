"""First moment each market becomes a positive flagship opportunity as offers land.

Replaying arrivals in ``landed_at`` order, an offer's *current* quote at arrival
instant ``L`` is its latest capture among rows landed by ``L``.  Each change of
an offer's current quote is a *version* valid over ``[from, to)`` in arrival
time.  A market's members at ``L`` are the versions with its key valid at
``L``; it is an opportunity when exactly two bookmakers have one member each.

Per market, a sweep over enter/leave events keeps, per bookmaker, a running
member count and the exclusive or of its members' ids.  Whenever a bookmaker has
exactly one member, that value *is* the member's id, so the two members' prices are
looked up by id and scored without ever collecting a market's history.  All
windows are per offer or per market and are streamed in sorted order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oddsflow.functions.odds import arbitrage_margin
from oddsflow.operators.history import OFFER_KEY
from oddsflow.schemas import MATCH_KEY
from oddsflow.session import reliable_checkpoint


def offer_versions(quotes: DataFrame, since: int | None = None) -> DataFrame:
    """Per offer, its current quote over arrival-time intervals ``[valid_from, valid_to)``.

    With ``since`` (an instant in microseconds), those that ended before it are left out.
    Returned rows carry a unique ``vid``; the result is checkpointed so the ids
    are stable for every later use.
    """
    payload = F.struct("captured_at", *MATCH_KEY, "odds")
    by_arrival = Window.partitionBy(*OFFER_KEY).orderBy("landed_at")
    # Quotes that land together see the same current one, so only the first of them can differ from its predecessor.
    current = quotes.withColumn("cur", F.max(payload).over(
        by_arrival.rangeBetween(Window.unboundedPreceding, Window.currentRow)))
    changed = current.withColumn("prev", F.lag("cur").over(by_arrival)).where(
        F.col("prev").isNull() | ~F.col("cur").eqNullSafe(F.col("prev")))
    versions = changed.select(
        *OFFER_KEY, F.col("landed_at").alias("valid_from"),
        F.lead("landed_at").over(by_arrival).alias("valid_to"),
        *[F.col(f"cur.{k}").alias(k) for k in MATCH_KEY], F.col("cur.odds").alias("odds"))
    if since is not None:
        versions = versions.where(F.col("valid_to").isNull() | (F.col("valid_to") >= F.timestamp_micros(F.lit(since))))
    return reliable_checkpoint(versions.where(F.col("criteria").isNotNull())
                               .withColumn("vid", F.monotonically_increasing_id()))


def bookmaker_tags(versions: DataFrame) -> list[str]:
    """The bookmakers present, ascending; without any, a blank one, so that no versions give no alerts."""
    return [r.source for r in versions.select("source").distinct().orderBy("source").collect()] or [""]


def paired_instants(versions: DataFrame) -> DataFrame:
    """The change instants at which a market is an opportunity: exactly two bookmakers have one member each.

    ``x`` and ``y`` are the members' ids, in the order of their sources.  ``place`` numbers all
    change instants of the market, and ``next_at`` is the one that follows, null after the last.
    """
    changes = F.array(F.struct(F.col("valid_from").alias("at"), F.lit(1).alias("sign")),
                      F.struct(F.col("valid_to").alias("at"), F.lit(-1).alias("sign")))
    # Each market is brought together once, for the sums per instant and the running ones.
    events = (versions.select(*MATCH_KEY, "source", "vid", "valid_from", "valid_to").repartition(*MATCH_KEY)
              .select(*MATCH_KEY, "source", "vid", F.inline(changes))
              .where((F.col("sign") == 1) | F.col("at").isNotNull()))
    sources = bookmaker_tags(versions)
    deltas = []
    for i, s in enumerate(sources):
        mine = F.col("source") == F.lit(s)
        deltas += [F.sum(F.when(mine, F.col("sign")).otherwise(0)).alias(f"n{i}"),
                   F.bit_xor(F.when(mine, F.col("vid")).otherwise(0)).alias(f"v{i}")]
    per_instant = events.groupBy(*MATCH_KEY, "at").agg(*deltas)
    market = Window.partitionBy(*MATCH_KEY).orderBy("at")
    upto = market.rowsBetween(Window.unboundedPreceding, 0)
    books = F.array(*[F.struct(F.sum(f"n{i}").over(upto).alias("n"), F.bit_xor(f"v{i}").over(upto).alias("vid"))
                      for i in range(len(sources))])
    states = per_instant.select(*MATCH_KEY, "at", F.lead("at").over(market).alias("next_at"),
                                F.row_number().over(market).alias("place"), books.alias("books"))
    single = F.filter("books", lambda b: b["n"] == 1)
    return (states.where((F.size(single) == 2) & F.forall("books", lambda b: b["n"] <= 1))
            .select(*MATCH_KEY, "at", "next_at", "place", F.get(single, 0)["vid"].alias("x"), F.get(single, 1)["vid"].alias("y")))


def first_alerts(quotes: DataFrame, threshold: float = 0.0, since: int | None = None) -> DataFrame:
    """One row per market whose flagship margin ever exceeds ``threshold``, at its first such instant.

    A market qualifies at an instant when exactly two bookmakers have one member
    each and no other bookmaker has any.  With ``since`` (in microseconds), only instants from then on count.
    """
    versions = offer_versions(quotes, since)
    instants = paired_instants(versions).select(*MATCH_KEY, "at", "x", "y")
    if since is not None:
        instants = instants.where(F.col("at") >= F.timestamp_micros(F.lit(since)))
    # There are as many members as versions: too many to broadcast, whatever their estimated size.
    member = lambda n: versions.select(F.col("vid").alias(n), F.col("source").alias(f"s{n}"), F.col("matchId").alias(f"m{n}"),
                                       F.col("odds").alias(f"o{n}")).hint("merge")
    scored = (instants.join(member("x"), "x").join(member("y"), "y")
              .withColumn("arbitrage", arbitrage_margin(F.col("ox"), F.col("oy")))
              .where(F.col("arbitrage") > F.lit(threshold)))
    first = scored.groupBy(*MATCH_KEY).agg(
        F.min(F.struct("at", "arbitrage", "sx", "sy", "mx", "my")).alias("hit"))
    return first.select(
        *MATCH_KEY, F.col("hit.at").alias("alert_at"), F.col("hit.arbitrage").alias("arbitrage"),
        F.array("hit.sx", "hit.sy").alias("sources"),
        F.array("hit.mx", "hit.my").alias("matchIds"))
