"""Pairs of a stream of offers don't depend on how the files arrive, and each is emitted once."""

import datetime as dt
import os

from pyspark.sql import functions as F

from compare import diff, spark_rows
from oddsflow.schemas import BOOK_A_OFFERS_DDL, BOOK_B_OFFERS_DDL
from oddsflow.sources import tables as T
from oddsflow.streaming import pairing


def test_arrivals_in_parts_and_replays_give_the_same_pairs(spark, data_root, scratch_dir):
    path, work = os.path.join(data_root, "sf0.001"), os.path.join(scratch_dir, "work")
    tables = {"a": (T.book_a_offers(spark, path), BOOK_A_OFFERS_DDL), "b": (T.book_b_offers(spark, path), BOOK_B_OFFERS_DDL)}
    span = tables["a"][0].agg(F.min("landed_at").alias("low"), F.max("landed_at").alias("high")).first()
    cuts = [None, span.low + (span.high - span.low) / 3, span.low + 2 * (span.high - span.low) / 3, None]
    emitted = 0
    for since, until in zip(cuts, cuts[1:]):
        for name, (rows, _) in tables.items():
            rows = rows if since is None else rows.where(F.col("landed_at") > F.lit(since))
            (rows if until is None else rows.where(F.col("landed_at") <= F.lit(until))).write.mode("append").parquet(os.path.join(scratch_dir, name))
        streams = [spark.readStream.schema(ddl).parquet(os.path.join(scratch_dir, name)) for name, (_, ddl) in tables.items()]
        pairing.run_pairing(spark, pairing.landing_quotes(*streams, T.market_aliases(spark, path)), work)
        now = pairing.read_pairs(spark, work).count()
        assert now > emitted
        emitted = now
    for _ in range(2):
        pairing.finish(spark, work)
    got, want = spark_rows(pairing.read_pairs(spark, work)), spark_rows(pairing.stream_quote_pairing(spark, path))
    assert got == want and sum(got.values()) > emitted, diff(got, want)


def test_a_market_is_brought_together_and_sorted_once(spark):
    # Made up for the test.
    row = ("book_a", "1", "1", dt.datetime(2026, 9, 1), "H", "A", "[2.5, 2.5]", "GOALS_OU", [2.0, 1.9])
    plan = pairing.with_partners(spark.createDataFrame([row], pairing.QUOTE_DDL))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and plan.count("Sort [") == 1
