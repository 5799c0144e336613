"""Jobs that hand data to each other: crawls to incremental runs, archives, alerts in batches."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from oddsflow.operators.alerts import first_alerts, offer_versions, paired_instants
from oddsflow.operators.components import connected_components
from oddsflow.operators.history import odds_versions
from oddsflow.plans import queries
from oddsflow.sources import tables as T
from oddsflow.streaming.alerts import add_quotes, read_alerts
from oddsflow.streaming.keyed_table import sliced
from oddsflow.streaming.scd import VERSION_COLUMNS, add_crawls, read_history


def test_rerun_of_a_snapshot_replaces_only_its_rows(spark, data_root, scratch_dir, monkeypatch):
    tables, history = os.path.join(data_root, "sf0.001"), os.path.join(scratch_dir, "history")
    runs = queries.landed_cutoffs(spark, tables)[-2:]
    for run_at in runs:
        queries.archive_snapshot(spark, tables, history, run_at)
    count = lambda: {r.run_id: r["count"] for r in spark.read.parquet(history).groupBy("run_id").count().collect()}
    before = count()
    found = queries.find_opportunities
    monkeypatch.setattr(queries, "find_opportunities", lambda *a, **k: found(*a, **k).limit(0))
    queries.archive_snapshot(spark, tables, history, runs[0])
    assert len(before) == 2 and sorted(count().values()) == [before[max(before)]]


QUOTES = ("source STRING, matchId STRING, betId STRING, participant1 STRING, participant2 STRING, line STRING, "
          "criteria STRING, odds ARRAY<DOUBLE>, captured_at TIMESTAMP, landed_at TIMESTAMP")


def test_a_market_is_brought_together_once(spark):
    versions = spark.createDataFrame([], f"{QUOTES}, vid BIGINT, valid_from TIMESTAMP, valid_to TIMESTAMP")
    plan = paired_instants(versions)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("small_share", [0.0, 1.0])
def test_small_and_large_batches_give_the_same_alerts(spark, scratch_dir, small_share):
    t = [dt.datetime(2026, 9, 1, h) for h in range(4)]
    old, new = ("H", None, "[2.5, 2.5]", "GOALS_OU"), ("H2", "A2", "[2.5, 2.5]", "GOALS_OU")
    first = [("book_a", "1", "1", *old, [2.3, 1.65], t[0], t[0]), ("book_b", "2", "2", *old, [2.0, 1.9], t[0], t[0]),
             ("book_a", "3", "3", *new, [2.3, 1.65], t[0], t[1]), ("book_b", "4", "4", *new, [2.0, 1.9], t[0], t[1]),
             ("book_b", "5", "5", *new, [2.0, 1.9], t[0], t[1])]
    # Once the third of its offers has moved to another market, the second market has a pair.
    second = [("book_b", "5", "5", "H3", "A3", "[2.5, 2.5]", "GOALS_OU", [2.0, 1.9], t[2], t[2]),
              ("book_a", "1", "1", *old, [2.4, 1.65], t[2], t[2])]
    for batch_id, rows in enumerate((first, second)):
        add_quotes(spark, spark.createDataFrame(rows, QUOTES), batch_id, scratch_dir, small_share=small_share)
    assert sorted((r.participant1, r.alert_at) for r in read_alerts(spark, scratch_dir).collect()) == [("H", t[0]), ("H2", t[2])]


@pytest.mark.parametrize("small_share", [0.0, 1.0])
def test_a_batch_may_bring_earlier_arrivals(spark, scratch_dir, small_share):
    t = [dt.datetime(2026, 9, 1, h) for h in range(5)]
    pair, late = (None, "A", "[2.5, 2.5]", "GOALS_OU"), ("H2", "A2", None, "GOALS_OU")
    first = [("book_a", "1", None, *pair, [2.3, 1.65], t[0], t[0]), ("book_a", "1", None, *pair, [2.3, 1.65], t[0], t[0]),
             ("book_a", "3", "3", *late, [2.3, 1.65], t[0], t[1]), ("book_a", "3", "3", *late, [1.1, 1.1], t[3], t[3])]
    # The first row arrived while the price of its market that has ended since still stood.
    second = [("book_b", "4", "4", *late, [2.0, 1.9], t[0], t[2]), ("book_b", "2", "2", *pair, [2.0, 1.9], t[4], t[4])]
    for batch_id, rows in enumerate((first, second)):
        add_quotes(spark, spark.createDataFrame(rows, QUOTES), batch_id, scratch_dir, small_share=small_share)
    assert {(r.participant2, r.alert_at) for r in read_alerts(spark, scratch_dir).collect()} == {("A", t[4]), ("A2", t[2])}


def test_quotes_that_ended_before_a_batch_are_not_swept_again(spark):
    t = [dt.datetime(2026, 9, 1, h, tzinfo=dt.timezone.utc) for h in range(4)]
    rows = [("book_a", "1", "1", "H", "A", "[2.5, 2.5]", "GOALS_OU", [2.0 + h, 1.65], t[h], t[h]) for h in range(4)]
    quotes = spark.createDataFrame(rows, QUOTES)
    left = lambda since: sorted(r.odds[0] for r in offer_versions(quotes, since).collect())
    assert left(None) == [2.0, 3.0, 4.0, 5.0]
    assert left(int(t[2].timestamp()) * 1_000_000) == [3.0, 4.0, 5.0]  # the second ends at that very instant


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_alerts_do_not_depend_on_the_batches(spark, data_root, scratch_dir, folder):
    quotes = queries.quotes(spark, os.path.join(data_root, folder)).where("landed_at IS NOT NULL").cache()
    low, high = quotes.selectExpr("min(unix_micros(landed_at))", "max(unix_micros(landed_at))").first()
    part = F.least(F.floor((F.unix_micros("landed_at") - low) * 3 / (high - low)), F.lit(2))
    for batch_id in (0, 1, 1, 2):  # the second batch runs twice, as after a stop
        add_quotes(spark, quotes.where(part == batch_id), batch_id, scratch_dir, batches_per_whole=2)
    alerts = read_alerts(spark, scratch_dir)
    assert spark_rows(alerts, alerts.columns) == spark_rows(first_alerts(quotes), alerts.columns)


def test_a_small_batch_opens_only_its_own_slices(spark, data_root, scratch_dir):
    quotes = queries.quotes(spark, os.path.join(data_root, "sf0.001")).where("landed_at IS NOT NULL").cache()
    alert_root, price_root = os.path.join(scratch_dir, "alerts"), os.path.join(scratch_dir, "prices")
    add_quotes(spark, quotes, 0, alert_root)
    add_crawls(spark, quotes, 0, price_root)
    # One offer of a fixture that shares no market with others comes again.
    again = quotes.where("criteria IS NULL").orderBy("matchId", "betId", "captured_at").limit(1)
    again = spark.createDataFrame(again.collect(), again.schema)
    own = f"slice={sliced(again, ['source', 'matchId']).first().slice}"
    others = [f for table in (f"{alert_root}/history", f"{price_root}/crawls")
              for f in glob.glob(f"{table}/batches/batch=0/slice=*/*.parquet") if own not in f.split(os.sep)]
    for name in others:  # made unreadable for the test: whoever opens one of these fails
        with open(name, "wb") as file:
            file.write(b"damaged")
    add_quotes(spark, again, 1, alert_root)
    add_crawls(spark, again, 1, price_root)
    assert len(others) > 60
    versions = read_history(spark, price_root)
    assert spark_rows(versions, VERSION_COLUMNS) == spark_rows(odds_versions(quotes), VERSION_COLUMNS)


def test_long_chain_of_names_is_one_component(spark):
    links = spark.range(1000).selectExpr("id AS src", "id + 1 AS dst")
    rows = connected_components(links).collect()
    assert len(rows) == 1001 and {r.component for r in rows} == {0}
