"""Positions and running totals inside large groups, without one task per group.

A group's rows are spread over cells by a hash.  Totals per cell are combined
map-side; a window over the cells (at most ``CELLS`` per group) gives each cell
its start, and a window inside each cell gives each row its place.  A group that
holds a third of all rows is thus still worked on by ``CELLS`` tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CELLS = 1024


def running_total(rows: DataFrame, group: Column, order: Sequence[Column], amount: Column,
                  name: str, seed: int = 0) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over the rows before this one in its group.

    ``group`` must not be null.  Rows follow a seeded hash of ``order``, so the sequence is a fixed
    shuffle.  Rows alike in ``order`` may swap places, which changes nothing but which is first.
    """
    keyed = (rows.withColumn("_group", group).withColumn("_amount", amount.cast("bigint"))
             .withColumn("_spread", F.xxhash64(F.lit(seed), *order))
             .withColumn("_cell", F.pmod("_spread", F.lit(CELLS))))
    sums = keyed.groupBy("_group", "_cell").agg(F.sum("_amount").alias("_sum"))
    cells_before = Window.partitionBy("_group").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("_group", "_cell", F.coalesce(F.sum("_sum").over(cells_before), F.lit(0)).alias("_start"))
    # The window and the join share their keys, so the rows themselves move once.
    rows_before = (Window.partitionBy("_group", "_cell").orderBy("_spread", *order)
                   .rowsBetween(Window.unboundedPreceding, -1))
    placed = keyed.withColumn("_inside", F.coalesce(F.sum("_amount").over(rows_before), F.lit(0)))
    return (placed.join(starts, ["_group", "_cell"]).withColumn(name, F.col("_start") + F.col("_inside"))
            .drop("_group", "_cell", "_amount", "_spread", "_inside", "_start"))
