"""Price arithmetic: scaling, margins, overround and stakes, as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def scale_thousandths(values: Column) -> Column:
    """Drop null and zero entries, then divide by 1,000 (``[1850, null, 0, -500]`` -> ``[1.85, -0.5]``)."""
    kept = F.filter(values, lambda x: x.isNotNull() & (x != 0))
    return F.transform(kept, lambda x: x / F.lit(1000.0))


def unusable_prices(odds: Column) -> Column:
    """True when an odds array cannot be scored: null, empty, or holding a null or non-positive price."""
    return (odds.isNull() | (F.size(odds) == 0)
            | F.exists(odds, lambda x: x.isNull() | (x <= 0)))


def arbitrage_margin(first: Column, second: Column) -> Column:
    """Pairwise margin of two quotes, in percent: ``100 - 100 * (1/hi + 1/lo)``.

    If the first quote's top price strictly exceeds the second's, ``hi`` is that
    top and ``lo`` is the second quote's lowest price; otherwise ``hi`` is the
    second's top and ``lo`` the first's lowest.  The rule ignores which outcome a
    price belongs to, so it can understate a real opportunity but never
    overstates one between two complete quotes.  Null when either array is
    unusable.  ``[2.3, 1.65]`` then ``[2.0, 1.9]`` gives 3.89016.
    """
    top1, top2 = F.array_max(first), F.array_max(second)
    first_wins = top1 > top2
    hi = F.when(first_wins, top1).otherwise(top2)
    lo = F.when(first_wins, F.array_min(second)).otherwise(F.array_min(first))
    margin = F.lit(100.0) - F.lit(100.0) * (F.lit(1.0) / hi + F.lit(1.0) / lo)
    return F.when(unusable_prices(first) | unusable_prices(second), F.lit(None)).otherwise(margin)


def two_positive_prices(odds: Column) -> Column:
    """True when the array holds exactly two prices and both are positive."""
    return (F.size(odds) == 2) & F.forall(odds, lambda x: x.isNotNull() & (x > 0))


def overround(odds: Column) -> Column:
    """A two-way quote's built-in margin: ``1/p1 + 1/p2 - 1``."""
    return F.lit(1.0) / F.get(odds, 0) + F.lit(1.0) / F.get(odds, 1) - F.lit(1.0)
