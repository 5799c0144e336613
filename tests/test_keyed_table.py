"""Keyed stream tables: replays, stops between writing and switching, small batches."""

import glob
import os

from pyspark.sql import functions as F

from oddsflow.streaming.keyed_table import add_batch, newest_whole, read_rows

DDL = "k STRING, v INT"


def largest(rows):
    return rows.groupBy("k").agg(F.max("v").alias("v"))


def table(spark, root):
    return {r.k: r.v for r in largest(read_rows(spark, root, DDL)).collect()}


def test_batches_replays_and_stops(spark, tmp_path):
    root = str(tmp_path / "table")
    assert table(spark, root) == {}

    def add(batch_id, rows):
        add_batch(spark, spark.createDataFrame(rows, DDL), root, DDL, batch_id, largest, batches_per_whole=2)

    add(0, [("a", 1), (None, 5)])
    add(1, [("a", 3), ("b", 2)])
    want = {"a": 3, "b": 2, None: 5}
    assert newest_whole(spark, root) == 1 and table(spark, root) == want
    whole = {f: os.path.getmtime(f) for f in glob.glob(f"{root}/whole/*/*")}
    add(1, [("a", 3), ("b", 2)])
    add(2, [("b", 1), ("c", 4)])
    want["c"] = 4
    assert table(spark, root) == want
    assert whole == {f: os.path.getmtime(f) for f in glob.glob(f"{root}/whole/*/*")}

    # A copy that stopped before its success marker: files are there, but nobody reads them.
    spark.createDataFrame([("a", 99)], DDL).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{root}/whole/upto=3")
    assert newest_whole(spark, root) == 1 and table(spark, root) == want
    add(3, [("a", 7)])
    want["a"] = 7
    assert newest_whole(spark, root) == 3 and table(spark, root) == want
