"""Timestamp parsing and UTC calendar helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO-8601 instant: date, time and an explicit zone (Z or an offset).
ISO_INSTANT = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?"
               r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)$")


def parse_instant(text: Column) -> Column:
    """Parse ISO-8601 instant text to a timestamp; null when absent or malformed (``TBD``)."""
    return F.when(text.rlike(ISO_INSTANT), text.try_cast("timestamp"))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def seconds_between(later: Column, earlier: Column) -> Column:
    """Whole seconds from ``earlier`` to ``later``, rounded down."""
    micros = F.unix_micros(later) - F.unix_micros(earlier)
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")
