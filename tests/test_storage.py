"""Sinks and the export: round trips, replacement rules and JSON-array lines."""

import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from builders import a_offer, aliases, book_a
from oddsflow.operators.normalise import fixture_quotes
from oddsflow.plans import queries
from oddsflow.sources import sinks


def test_raw_batches_hold_at_most_50_offers_per_file(spark, scratch_dir):
    rows = [a_offer(f"2:{i}", i, "H", "A", "Total Goals", [("Over 2,5", 2.0), ("Under 2,5", 1.8)])
            for i in range(120)]
    sinks.write_raw_batches(book_a(spark, rows).coalesce(1), scratch_dir, "book_a")
    files = glob.glob(os.path.join(scratch_dir, "source=book_a", "*.json"))
    sizes = sorted(sum(1 for _ in open(f)) for f in files)
    assert sizes == [20, 50, 50]
    sinks.write_raw_batches(book_a(spark, rows[:10]), scratch_dir, "book_a")  # appends
    assert spark.read.json(os.path.join(scratch_dir, "source=book_a")).count() == 130


def test_a_raw_batch_is_one_file(spark, scratch_dir):
    rows = [a_offer(f"2:{i}", i, "H", "A", "Total Goals", [("Over 2,5", 2.0), ("Under 2,5", 1.8)]) for i in range(5)]
    sinks.write_raw_batches(book_a(spark, rows).coalesce(1), scratch_dir, "book_a", batch_size=2)
    names = [n for n in os.listdir(os.path.join(scratch_dir, "source=book_a")) if "SUCCESS" not in n]
    assert len(names) == 3 and all(n.endswith(".json") for n in names)


def test_write_quotes_replaces_only_its_source_even_when_empty(spark, scratch_dir):
    q = fixture_quotes(book_a(spark, [a_offer("2:1", 1, "H", "A", "Total Goals",
                                              [("Over 2,5", 2.0), ("Under 2,5", 1.8)])]),
                       aliases(spark)).select("source", "matchId", "betId", "participant1", "participant2",
                                              "sport", "competition", "criteria", "line", "odds")
    sinks.write_quotes(q, scratch_dir, "book_a")
    sinks.write_quotes(q.withColumn("source", F.lit("book_b")), scratch_dir, "book_b")
    assert sinks.read_quotes(spark, scratch_dir).groupBy("source").count().count() == 2
    sinks.write_quotes(q.limit(0), scratch_dir, "book_a")
    stored = sinks.read_quotes(spark, scratch_dir)
    assert [r.source for r in stored.collect()] == ["book_b"]
