"""Keyed tables kept current by a stream: a log of small batches and, now and then, the whole table.

A micro-batch writes only its own folder, ``batches/batch=<id>``, so a batch that runs again
replaces nothing but itself.  After every few batches the reduced table goes to
``whole/upto=<id>``, which readers use once its success marker, written last, is there.  A job
that stops at any moment therefore loses no rows, and a small batch does not rewrite the table.
Superseded folders stay for readers that still use them; a retention job may remove them.

Rows with a ``slice`` column are stored in one folder per slice, so that a batch that concerns
few keys opens only the files of their slices (see ``sliced``).
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsflow.streaming.incremental import path_exists

BATCHES_PER_WHOLE = 20
SLICES = 64

# A batch with a larger share of a stored table concerns most of it: choosing rows first would move more than it saves.
SMALL_SHARE = 0.1


def sliced(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``slice``: rows alike in ``keys`` share one of ``SLICES`` parts of a table."""
    return rows.withColumn("slice", F.pmod(F.xxhash64(*keys), F.lit(SLICES)).cast("int"))


def same_slices(table: DataFrame, rows: DataFrame) -> DataFrame:
    """The part of a stored ``table`` in the slices of ``rows``; the files of others stay closed.

    The slices are found first, at most ``SLICES`` numbers, so that they prune the table's folders.
    """
    return table.where(F.col("slice").isin([r.slice for r in rows.select("slice").distinct().collect()]))


def store(rows: DataFrame, path: str) -> None:
    if "slice" in rows.columns:
        # Few files for a small slice, several for a large one.
        rows.hint("rebalance", F.col("slice")).write.mode("overwrite").partitionBy("slice").parquet(path)
    else:
        rows.write.mode("overwrite").parquet(path)


def newest_whole(spark: SparkSession, root: str) -> int:
    """The last batch in the newest complete copy of the table, -1 if there is none."""
    marks = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(root, "whole", "upto=*", "_SUCCESS"))
    found = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks)
    return max((int(f.getPath().getParent().getName().split("=")[1]) for f in found or []), default=-1)


def batch_share(spark: SparkSession, root: str, batch_id: int) -> float:
    """The share of a stored table that one batch brought, in bytes or files, whichever is less; no file is opened."""
    def stored(folder: str) -> tuple[int, int]:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(path)
        return found.getLength(), found.getFileCount()

    own, whole = stored(os.path.join(root, "batches", f"batch={batch_id}")), stored(root)
    return min(part / max(total, 1) for part, total in zip(own, whole))


def read_rows(spark: SparkSession, root: str, ddl: str) -> DataFrame:
    """All stored rows, not yet reduced, with the ``batch`` that they came with."""
    whole, batches = newest_whole(spark, root), os.path.join(root, "batches")
    if not path_exists(spark, batches):
        return spark.createDataFrame([], f"{ddl}, batch BIGINT")
    rows = spark.read.schema(f"{ddl}, batch BIGINT").parquet(batches).where(F.col("batch") > whole)
    if whole < 0:
        return rows
    older = spark.read.schema(ddl).parquet(os.path.join(root, "whole", f"upto={whole}"))
    return rows.unionByName(older.withColumn("batch", F.lit(whole).cast("bigint")))


def read_batch(spark: SparkSession, root: str, ddl: str, batch_id: int) -> DataFrame:
    """The rows that one batch brought."""
    return spark.read.schema(ddl).parquet(os.path.join(root, "batches", f"batch={batch_id}"))


def add_batch(spark: SparkSession, rows: DataFrame, root: str, ddl: str, batch_id: int,
              reduced: Callable[[DataFrame], DataFrame], batches_per_whole: int = BATCHES_PER_WHOLE) -> None:
    """Store a batch's rows; ``reduced`` maps stored rows to those that the table still needs."""
    store(rows, os.path.join(root, "batches", f"batch={batch_id}"))
    if (batch_id + 1) % batches_per_whole == 0 and newest_whole(spark, root) < batch_id:
        store(reduced(read_rows(spark, root, ddl)).drop("batch"), os.path.join(root, "whole", f"upto={batch_id}"))
