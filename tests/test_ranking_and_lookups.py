"""Global rank across many partitions, and dimension lookups above the broadcast bound."""

import random

from pyspark.sql import functions as F

from builders import bookmakers
from oddsflow.operators import dimensions
from oddsflow.operators.export import global_rank, pack_json_arrays


def test_global_rank_is_dense_and_ordered_across_partitions(spark):
    rng = random.Random(7)
    values = [(i, rng.choice([None, rng.random()])) for i in range(3000)]
    df = spark.createDataFrame(values, "id INT, v DOUBLE").repartition(13)
    order = [F.col("v").desc_nulls_last(), F.col("id").asc()]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ranked = global_rank(df, order).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    expected = sorted(values, key=lambda r: (r[1] is None, -(r[1] or 0.0), r[0]))
    got = sorted(ranked, key=lambda r: r["rank"])
    assert [r["rank"] for r in got] == list(range(1, 3001))
    assert [(r["id"], r["v"]) for r in got] == expected


def test_ranks_start_anew_for_each_day_also_within_and_across_partitions(spark):
    values = [(day, i) for day, n in ((1, 2000), (2, 1), (3, 0), (4, 700), (5, 3)) for i in range(n)]
    df = spark.createDataFrame(values, "day INT, v INT").repartition(9)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ranked = global_rank(df, [F.col("day"), F.col("v").desc()], by=["day"]).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    last = {day: max(v for d, v in values if d == day) for day, _ in values}
    assert len(ranked) == len(values) and all(r["rank"] == last[r.day] - r.v + 1 for r in ranked)


def test_packed_lines_hold_at_most_per_line_rows(spark):
    df = spark.createDataFrame([(i, float(i)) for i in range(95)], "id INT, v DOUBLE").repartition(5)
    ranked = global_rank(df, [F.col("v").asc()])
    lines = pack_json_arrays(ranked, ["id", "v"], per_line=10).orderBy("bucket").collect()
    assert [r.bucket for r in lines] == list(range(10))
    assert lines[-1].json.count('"id"') == 5 and lines[0].json.startswith('[{"id":0,')


def test_unknown_bookmakers_have_no_link(spark):
    linked = dimensions.with_event_url(spark.createDataFrame([("book_a", "1"), ("book_z", "2")],
                                                             "source STRING, matchId STRING"),
                                       bookmakers(spark))
    assert {r.source: r.url for r in linked.collect()} == {"book_a": "https://a.example/e/1",
                                                           "book_z": None}
