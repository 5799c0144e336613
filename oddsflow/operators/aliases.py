"""Compiling hand-kept label entries into one alias catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def alias_catalog(entries: DataFrame) -> DataFrame:
    """One row per ``(source, label)``: the code of its latest entry, and the codes that this replaced.

    An event-shaped feed's label is the name, a space and the offer type, as quotes look it up.  Text
    stays exact.  Entries combine by code first, so a label that is written over and over stays small.
    """
    label = F.when(F.col("offer_type").isNull(), F.col("name")).otherwise(F.concat_ws(" ", "name", "offer_type"))
    codes = entries.groupBy("source", label.alias("label"), "criteria").agg(F.max("entry_id").alias("last_entry"), F.count(F.lit(1)).alias("n"))
    labels = codes.groupBy("source", "label").agg(
        F.max_by("criteria", "last_entry").alias("criteria"), F.sum("n").alias("entries"), F.collect_list("criteria").alias("all"))
    return labels.select("source", "label", "criteria", "entries",
                         F.array_sort(F.array_except("all", F.array("criteria"))).alias("replaced"))
