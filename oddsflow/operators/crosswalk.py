"""Linking two bookmakers' fixtures of the same match by their team names.

Fixtures are compared only within the same kick-off and competition.  Each then keeps its best
counterpart, and a link needs both to choose each other, so no fixture is linked twice.
"""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from oddsflow.functions.time import parse_instant

LEAST_SCORE = 0.75


def plain_name(name: str) -> str:
    """Lower case, no accents, single spaces."""
    decomposed = unicodedata.normalize("NFD", name.lower())
    return " ".join("".join(c for c in decomposed if not unicodedata.category(c).startswith("M")).split())


@F.arrow_udf(StringType())
def plain_names(names: pa.Array) -> pa.Array:
    # Spark has no function that decomposes characters.
    return pa.array([plain_name(n) if n is not None else None for n in names.to_pylist()], pa.string())


def similarity(a: Column, b: Column) -> Column:
    """1 for equal names, less by each edited character's share of the longer one."""
    longer = F.greatest(F.char_length(a), F.char_length(b))
    return F.when(longer == 0, F.lit(1.0)).otherwise(F.lit(1.0) - F.levenshtein(a, b) / longer)


def named_fixtures(catalog: DataFrame, source: str, prefix: str) -> DataFrame:
    rows = catalog.where((F.col("source") == source) & F.col("participant1").isNotNull() & F.col("participant2").isNotNull())
    return (rows.withColumn("kickoff", parse_instant(F.col("startDate"))).where("kickoff IS NOT NULL AND competition IS NOT NULL")
            .select("kickoff", "competition", F.col("matchId").alias(f"{prefix}_match_id"),
                    plain_names("participant1").alias(f"{prefix}_home"), plain_names("participant2").alias(f"{prefix}_away")))


def link_fixtures(catalog: DataFrame, first: str, second: str, least_score: float = LEAST_SCORE) -> DataFrame:
    """``(a_match_id, b_match_id, kickoff, score, swapped)`` of the matches that both sources list.

    ``score`` is the mean similarity of the two teams' names, with home and away ``swapped`` where that
    fits better.  Equal scores prefer the smaller id.
    """
    pairs = named_fixtures(catalog, first, "a").join(named_fixtures(catalog, second, "b"), ["kickoff", "competition"])
    straight = (similarity(F.col("a_home"), F.col("b_home")) + similarity(F.col("a_away"), F.col("b_away"))) / 2
    crossed = (similarity(F.col("a_home"), F.col("b_away")) + similarity(F.col("a_away"), F.col("b_home"))) / 2
    scored = (pairs.withColumn("straight", straight).withColumn("crossed", crossed)
              .select("a_match_id", "b_match_id", "kickoff", F.round(F.greatest("straight", "crossed"), 6).alias("score"),
                      (F.col("crossed") > F.col("straight")).alias("swapped"))
              .where(F.col("score") >= least_score))
    choice = lambda own, other: F.row_number().over(Window.partitionBy(own).orderBy(F.desc("score"), other))
    return (scored.withColumn("of_a", choice("a_match_id", "b_match_id")).withColumn("of_b", choice("b_match_id", "a_match_id"))
            .where("of_a = 1 AND of_b = 1").drop("of_a", "of_b"))
