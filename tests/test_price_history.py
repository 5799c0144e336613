"""Price history kept by a stream: any batches, small or large, give the versions of all crawls together."""

import datetime as dt

import pytest

from compare import spark_rows
from oddsflow.operators.history import odds_versions, standing_quotes
from oddsflow.streaming.keyed_table import read_batch
from oddsflow.streaming.scd import VERSION_COLUMNS, VERSION_DDL, add_crawls, crawls_of_changed_offers, read_history

QUOTES = "source STRING, matchId STRING, betId STRING, captured_at TIMESTAMP, odds ARRAY<DOUBLE>"
T = [dt.datetime(2026, 9, 1, h) for h in range(6)]
BATCHES = [
    [("book_a", "1", "1", T[1], [2.0, 1.8]), ("book_a", "1", "1", T[1], [2.0, 1.8]), ("book_a", "2", None, T[1], None)],
    [("book_a", "1", "1", T[3], [2.0, 1.8]), ("book_b", "7", "7", T[2], [1.5, 2.6])],
    # A late crawl splits the open version; the offer without an id comes again.
    [("book_a", "1", "1", T[2], [2.1, 1.8]), ("book_a", "2", None, T[4], [3.0, None])],
]


@pytest.mark.parametrize("small_share", [0.0, 1.0])
def test_batches_give_the_versions_of_all_crawls(spark, scratch_dir, small_share):
    for batch_id in (0, 1, 1, 2):  # the second batch runs twice, as after a stop
        rows = spark.createDataFrame(BATCHES[batch_id], QUOTES)
        add_crawls(spark, rows, batch_id, scratch_dir, batches_per_whole=2, small_share=small_share)
    every = spark.createDataFrame([r for rows in BATCHES for r in rows], QUOTES)
    assert spark_rows(read_history(spark, scratch_dir), VERSION_COLUMNS) == spark_rows(odds_versions(every), VERSION_COLUMNS)
    newest = read_batch(spark, f"{scratch_dir}/versions", VERSION_DDL, 2)
    assert {(r.matchId, r.betId) for r in newest.collect()} == {("1", "1"), ("2", None)}


def test_a_large_batch_moves_the_stored_crawls_once(spark):
    stored = spark.createDataFrame([(*r, i) for i, rows in enumerate(BATCHES) for r in rows], f"{QUOTES}, batch BIGINT")
    versions = odds_versions(crawls_of_changed_offers(stored, stored.where("batch = 2"), 2, small=False))
    plan = versions._jdf.queryExecution().sparkPlan().toString()
    executed = versions._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and executed.count("Exchange hashpartitioning") == 1


def test_standing_quotes_count_a_crawl_once_whatever_its_copies_and_gaps(spark):
    hour = lambda h: dt.datetime(2026, 9, 1, h)
    rows = [("a", "m", "1", hour(1), "x", [2.0]), ("a", "m", "1", hour(1), "x", [2.0]), ("a", "m", "1", hour(1), None, [9.0]),
            ("a", "m", "1", hour(3), "x", None), ("a", "m", "1", None, "x", [3.0]), ("a", "m", "1", None, "x", [3.0]),
            ("a", None, None, hour(2), "y", [1.0]), ("a", None, None, hour(2), "y", [1.0]), ("b", "m", "1", None, "z", [])]
    table = spark.createDataFrame(rows, "source string, matchId string, betId string, captured_at timestamp, line string, odds array<double>")
    standing = standing_quotes(table, ["line", "odds"])
    assert standing._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert standing.columns == ["source", "matchId", "betId", "valid_from", "valid_to", "line", "odds"]
    assert sorted(map(tuple, standing.collect()), key=str) == sorted([
        ("a", "m", "1", None, hour(1), "x", [3.0]), ("a", "m", "1", hour(1), hour(3), None, [9.0]), ("a", "m", "1", hour(3), None, "x", None),
        ("a", None, None, hour(2), None, "y", [1.0]), ("b", "m", "1", None, None, "z", [])], key=str)
