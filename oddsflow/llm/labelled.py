"""Bounded, repeatable samples of labelled rows for fitting models, and rows held out from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """A third of all documents by id, kept apart for measuring; a null id is not held out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def labelled_sample(labels: DataFrame, texts: DataFrame, per_label: int) -> list:
    """``(text, label)`` rows: at most ``per_label`` documents of each label, the first by a hash of their id.

    ``labels`` is ``(doc_id, label)``, ``texts`` is ``(doc_id, text)``.  The ids are picked first, so texts are
    only moved for documents that were picked.  Labels are counted, and only hashes below a bound that leaves
    about twice as many as needed are put in order, so that step does not grow with the table.
    """
    labels = labels.where("doc_id IS NOT NULL AND label IS NOT NULL").select("doc_id", "label")
    counts = labels.groupBy("label").agg((F.lit(2.0 * per_label + 100) / F.count(F.lit(1))).alias("_share"))
    low = F.xxhash64("doc_id") / F.lit(2.0**64) + 0.5 < F.col("_share")
    best = Window.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id")
    # The counts have one row per label, fewer than the sample that is broadcast below.
    picked = (labels.join(F.broadcast(counts), "label").where(low).drop("_share")
              .withColumn("_place", F.row_number().over(best)).where(F.col("_place") <= per_label))
    rows = texts.where("text IS NOT NULL").join(F.broadcast(picked), "doc_id").select("text", "label", "_place")
    return sorted(rows.collect(), key=lambda r: (str(r["label"]), r["_place"], r["text"]))
