"""Ranking a stored snapshot and packing it into lines of JSON arrays.

A global 1..n rank is computed without funnelling rows through one task: the
snapshot is sorted (range-partitioned), materialised with a reliable
checkpoint so its partition layout is fixed, then each row's rank is its
position inside its partition plus the row count of all earlier partitions.
Only the per-partition counts (one row per partition) are combined centrally.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oddsflow.session import reliable_checkpoint


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank", by: Sequence[str] = ()) -> DataFrame:
    """Add a dense 1..n ``rank`` following ``order``.  Checkpoints the sorted rows.

    Ranks start anew for each value of the columns ``by``, which are never null and which ``order`` begins with.
    """
    ordered = reliable_checkpoint(df.orderBy(*order))
    tagged = (ordered.withColumn("_part", F.spark_partition_id())
              .withColumn("_row", F.monotonically_increasing_id()))
    counts = tagged.groupBy(*by, "_part").agg(F.count(F.lit(1)).alias("_rows"), F.min("_row").alias("_first"))
    before = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*by, "_part", (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).alias("_offset"))
    return (tagged.join(F.broadcast(offsets), [*by, "_part"])
            .withColumn(rank_col, (F.col("_offset") + F.col("_row") + F.lit(1)).cast("bigint"))
            .drop("_part", "_row", "_offset"))


def row_to_json(columns: Sequence[str]) -> Column:
    """One JSON object per row: keys in alphabetical order, null fields omitted."""
    return F.to_json(F.struct(*sorted(columns)))


def pack_json_arrays(ranked: DataFrame, columns: Sequence[str], per_line: int = 1000, by: Sequence[str] = ()) -> DataFrame:
    """Pack ranked rows into ``[obj, obj, ...]`` lines of at most ``per_line`` rows.

    ``bucket = floor((rank - 1) / per_line)``; each line lists its rows in rank
    order, so concatenating the lines in bucket order gives the whole snapshot.
    A line's size is bounded by ``per_line``, never by the table.  Ranks may start
    anew for each value of the columns ``by``, which are kept.
    """
    rows = ranked.select(
        *by, F.floor((F.col("rank") - 1) / F.lit(per_line)).cast("bigint").alias("bucket"),
        F.struct(F.col("rank"), row_to_json(columns).alias("json")).alias("item"))
    packed = rows.groupBy(*by, "bucket").agg(F.array_sort(F.collect_list("item")).alias("items"))
    body = F.array_join(F.transform("items", lambda x: x["json"]), ", ")
    return packed.select(*by, "bucket", F.concat(F.lit("["), body, F.lit("]")).alias("json"))


def top_rows(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows in ``order`` with their rank (planned as a top-k, no full sort)."""
    head = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return head.withColumn("rank", F.row_number().over(w))
