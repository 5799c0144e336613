"""Which labels of two bookmakers mean the same market, judged by their prices alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsflow.functions.odds import two_positive_prices
from oddsflow.operators.dimensions import map_market

LEAST_MEETINGS = 5


def fair_values(quotes: DataFrame, source: str, side: str) -> DataFrame:
    """The first outcome's share of the implied chances, once per label and value on a line of a match."""
    known = [F.col(c).isNotNull() for c in ("label", "participant1", "participant2", "line")]
    first, second = F.lit(1.0) / F.get("odds", 0), F.lit(1.0) / F.get("odds", 1)
    return (quotes.where((F.col("source") == source) & two_positive_prices(F.col("odds"))).where(known[0] & known[1] & known[2] & known[3])
            .groupBy("participant1", "participant2", "line", F.col("label").alias(f"label_{side}"), (first / (first + second)).alias(f"fair_{side}"))
            .agg(F.count(F.lit(1)).alias(f"n_{side}")))


def match_labels(quotes: DataFrame, aliases: DataFrame, first: str, second: str, least_meetings: int = LEAST_MEETINGS) -> DataFrame:
    """Every pair of labels that meet on a line of a match, with the mean gap of their fair values.

    ``same_market`` marks pairs that meet often enough and are closer than any other such pair of either
    label.  The alias table only adds the codes that the labels have at present.  Quotes with the same
    label and prices are joined once and counted; Spark splits a match that holds many others.
    """
    met = fair_values(quotes, first, "a").join(fair_values(quotes, second, "b"), ["participant1", "participant2", "line"])
    weight = F.col("n_a") * F.col("n_b")
    pairs = (met.groupBy("label_a", "label_b")
             .agg(F.sum(weight).alias("meetings"), (F.sum(weight * F.abs(F.col("fair_a") - F.col("fair_b"))) / F.sum(weight)).alias("gap"))
             .withColumn("close", F.when(F.col("meetings") >= least_meetings, F.round("gap", 6))))
    for side, source in (("a", first), ("b", second)):
        best = pairs.groupBy(F.col(f"label_{side}").alias("own")).agg(F.min("close").alias(f"best_{side}"))
        pairs = pairs.join(best, F.col(f"label_{side}") == F.col("own")).drop("own")
        pairs = map_market(pairs, aliases, source, f"label_{side}").withColumnRenamed("criteria", f"criteria_{side}")
    same = F.coalesce((F.col("close") <= F.col("best_a")) & (F.col("close") <= F.col("best_b")), F.lit(False))
    return pairs.select("label_a", "label_b", "meetings", "gap", "criteria_a", "criteria_b", same.alias("same_market"))
