"""Small dimension tables (market aliases, bookmakers) and how they are joined.

The joins carry no hints: Spark broadcasts a dimension when its measured size allows,
and otherwise shuffles and splits skewed keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def market_lookup(aliases: DataFrame, source: str) -> DataFrame:
    """One row per alias label of ``source``: ``(alias_label, criteria)``.

    Repeated alias rows collapse to one, so the lookup never multiplies quotes.
    Should a label ever map to two codes, the smallest wins, deterministically.
    """
    return (aliases.where(F.col("source") == F.lit(source))
            .groupBy(F.col("label").alias("alias_label"))
            .agg(F.min("criteria").alias("criteria")))


def map_market(df: DataFrame, aliases: DataFrame, source: str,
               label_col: str = "label") -> DataFrame:
    """Add ``criteria``: the canonical market of ``label_col``, null when unmapped.

    Exact text match: no trimming or case folding.
    """
    lookup = market_lookup(aliases, source)
    return (df.join(lookup, F.col(label_col) == F.col("alias_label"), "left")
            .drop("alias_label"))


def map_markets(df: DataFrame, aliases: DataFrame) -> DataFrame:
    """``map_market`` for rows of several bookmakers at once, replacing their ``criteria``."""
    lookup = aliases.groupBy("source", "label").agg(F.min("criteria").alias("criteria"))
    return df.drop("criteria").join(lookup, ["source", "label"], "left")


def link_prefixes(bookmakers: DataFrame) -> DataFrame:
    """``(source, link_prefix)``, one row per bookmaker."""
    return (bookmakers.groupBy(F.col("source").alias("link_source"))
            .agg(F.min("link_prefix").alias("link_prefix")))


def with_event_url(df: DataFrame, bookmakers: DataFrame, out: str = "url",
                   source_col: str = "source", match_col: str = "matchId") -> DataFrame:
    """Add the bookmaker's event link: its link prefix followed by the match id.

    Null when the source has no bookmaker row, a null prefix, or a null id.
    """
    prefixes = link_prefixes(bookmakers)
    return (df.join(prefixes, F.col(source_col) == F.col("link_source"), "left")
            .withColumn(out, F.concat(F.col("link_prefix"), F.col(match_col).cast("string")))
            .drop("link_source", "link_prefix"))
