"""The feed registry and the command-line runner."""

import os

import pytest

from oddsflow import feeds
from oddsflow.sources import tables as T


def test_feed_shapes_from_the_bookmakers_table(spark, data_root):
    shapes = feeds.feeds_from_table(T.bookmakers(spark, os.path.join(data_root, "sf0.001")))
    assert shapes == {"book_a": "fixture", "book_b": "event"}
    assert feeds.feed_of("book_x", "event") == "event"
    with pytest.raises(ValueError):
        feeds.feed_of("book_x")
