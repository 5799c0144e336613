"""Bookmaker feed adapters.

Every bookmaker delivers one of two response shapes: a *fixture* feed (decimal
prices, the line inside option names such as ``Over 2,5``) or an *event* feed
(prices and lines in thousandths, offer type beside the criterion).  Jobs take
the bookmaker's source tag and pick the adapter from its feed shape; a new
bookmaker with one of these shapes needs only its tag here (or in the
``bookmakers`` table's ``feed_format``) and its rows in the alias table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

FIXTURE = "fixture"
EVENT = "event"

# Feed shape of each bookmaker in the stored tables (their ``feed_format``).
KNOWN_FEEDS = {"book_a": FIXTURE, "book_b": EVENT}


def feed_of(source: str, feed: str | None = None) -> str:
    """The feed shape of ``source``: ``feed`` if given, else the known shape."""
    shape = feed or KNOWN_FEEDS.get(source)
    if shape not in (FIXTURE, EVENT):
        raise ValueError(f"no feed adapter for source {source!r}; pass feed='fixture' or 'event'")
    return shape


def feeds_from_table(bookmakers: DataFrame) -> dict[str, str]:
    """``source -> feed_format`` from the bookmakers table, one row per bookmaker."""
    rows = bookmakers.where("feed_format IS NOT NULL").select("source", "feed_format").collect()
    return {r.source: r.feed_format for r in rows}
