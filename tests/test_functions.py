"""Golden cases for the column expressions."""

import pytest
from pyspark.sql import functions as F

from oddsflow.functions.odds import arbitrage_margin, scale_thousandths
from oddsflow.functions.text import (
    event_line_key,
    fixture_line_key,
    numeric_line_key,
    template_team_names,
)
from oddsflow.functions.time import parse_instant, utc_date

MARGIN_CASES = [
    ([2.3, 1.65], [2.0, 1.9], 3.890160),
    ([1.95, 1.85], [1.9, 1.88], -4.473541),
    ([2.0, 2.0], [2.0, 2.0], 0.0),
    ([2.2, 1.7], [1.8, 2.1], -1.010101),
    ([2.0, 1.8], [2.0, 1.9], -5.555556),
    ([2.0, 1.9], [2.0, 1.8], -2.631579),
    ([], [2.0, 1.9], None),
    ([2.0, None], [2.0, 1.9], None),
    ([0.0, 1.5], [2.0, 1.9], None),
    ([2.0, 1.9], [-1.0, 1.9], None),
    (None, [2.0, 1.9], None),
]


@pytest.mark.parametrize("first,second,expected", MARGIN_CASES)
def test_arbitrage_margin(spark, first, second, expected):
    df = spark.createDataFrame([(first, second)], "a array<double>, b array<double>")
    got = df.select(arbitrage_margin(F.col("a"), F.col("b")).alias("m")).first().m
    if expected is None:
        assert got is None
    else:
        assert got == pytest.approx(expected, abs=1e-6)


def test_scale_thousandths_drops_nulls_and_zeros(spark):
    df = spark.createDataFrame([([1850, None, 0, -500],), (None,), ([],)], "x array<bigint>")
    got = [r.s for r in df.select(scale_thousandths(F.col("x")).alias("s")).collect()]
    assert got == [[1.85, -0.5], None, []]


@pytest.mark.parametrize("names,expected", [
    (["Over 2,5", "Under 2,5"], "[2.5, 2.5]"),
    (["Over 10", "Under 10"], "[10, 10]"),
    (["Yes", "No"], "[Yes, No]"),
    (["Alpha FC", None], "[Alpha FC, null]"),
    ([], "[]"),
    (None, None),
])
def test_fixture_line_key(spark, names, expected):
    df = spark.createDataFrame([(names,)], "n array<string>")
    assert df.select(fixture_line_key(F.col("n")).alias("k")).first().k == expected


@pytest.mark.parametrize("lines,labels,expected", [
    ([2500, 2500], ["Over", "Under"], "[2.5, 2.5]"),
    ([10000, 10000], ["Over", "Under"], "[10.0, 10.0]"),
    ([0, 0], ["1", "2"], "[1, 2]"),
    ([-1500, 1500], ["1", "2"], "[-1.5, 1.5]"),
    ([None, None], ["Yes", "No"], "[Yes, No]"),
    ([2500], ["Over", None], "[Over, null]"),
])
def test_event_line_key(spark, lines, labels, expected):
    df = spark.createDataFrame([(lines, labels)], "l array<bigint>, n array<string>")
    assert df.select(event_line_key(F.col("l"), F.col("n")).alias("k")).first().k == expected


@pytest.mark.parametrize("label,home,away,expected", [
    ("Alpha B to Score", "Alpha", "Alpha B", "Team 1 B to Score"),
    ("Alpha FC (Res.) Total Goals", "Alpha FC (Res.)", "Beta", "Team 1 Total Goals"),
    ("Total Goals", "", "Beta", "Total Goals"),
    ("Total Goals", None, "Beta", None),
    ("alpha Total", "Alpha", "Beta", "alpha Total"),
])
def test_template_team_names(spark, label, home, away, expected):
    df = spark.createDataFrame([(label, home, away)], "l string, h string, a string")
    got = df.select(template_team_names(F.col("l"), F.col("h"), F.col("a")).alias("t")).first().t
    assert got == expected


@pytest.mark.parametrize("line,expected", [
    ("[10, 10]", "[10, 10]"),
    ("[10.0, 10.0]", "[10, 10]"),
    ("[-1.50, 1.5]", "[-1.5, 1.5]"),
    ("[-0.0, 0]", "[0, 0]"),
    ("[0.50, 007]", "[0.5, 7]"),
    ("[Yes, No]", "[Yes, No]"),
    ("[2.5, Over]", "[2.5, Over]"),
    ("[]", "[]"),
    (None, None),
])
def test_numeric_line_key(spark, line, expected):
    df = spark.createDataFrame([(line,)], "l string")
    assert df.select(numeric_line_key(F.col("l")).alias("k")).first().k == expected


def test_parse_instant_and_utc_date(spark):
    import datetime as dt
    df = spark.createDataFrame(
        [("2026-08-08T00:30:00Z",), ("2026-08-08T01:30:00+02:00",), ("TBD",), (None,), ("2026-08-08",)],
        "s string")
    got = [r.t for r in df.select(parse_instant(F.col("s")).alias("t")).collect()]
    assert got[0] == dt.datetime(2026, 8, 8, 0, 30)
    assert got[1] == dt.datetime(2026, 8, 7, 23, 30)
    assert got[2:] == [None, None, None]
    day = df.select(utc_date(parse_instant(F.col("s"))).alias("d")).first().d
    assert day == dt.date(2026, 8, 8)


def test_match_hash_golden_value(spark):
    df = spark.createDataFrame([("Alpha FC", "Beta FC", "League 0")], "a string, b string, c string")
    assert df.select(F.hash("a", "b", "c").alias("h")).first().h == 196914850
