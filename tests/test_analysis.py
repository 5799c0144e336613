"""Queries over both bookmakers against plain searches."""

import datetime as dt
import os
import unicodedata
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from oddsflow.functions.time import parse_instant
from oddsflow.operators.backtest import backtest
from oddsflow.operators.crosswalk import link_fixtures
from oddsflow.operators.reports import alias_table_audit
from oddsflow.plans import analysis, queries
from oddsflow.sources import tables as T

UTC = dt.timezone.utc
SCALES = pytest.mark.parametrize("scale", ["sf0.001", "odd"])


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain_links(rows: list) -> set:
    """``rows``: (source, id, home, away, kick-off, competition)."""
    def plain(name):
        return " ".join("".join(c for c in unicodedata.normalize("NFD", name.lower()) if not unicodedata.combining(c)).split())

    def alike(a, b):
        a, b = plain(a), plain(b)
        return 1 - edits(a, b) / max(len(a), len(b)) if a or b else 1.0

    scores = {}
    for _, a, home, away, kickoff, competition in (r for r in rows if r[0] == "book_a"):
        for _, b, other_home, other_away, other_kickoff, other in (r for r in rows if r[0] == "book_b"):
            if None not in (home, away, other_home, other_away, kickoff, competition) and (kickoff, competition) == (other_kickoff, other):
                straight = (alike(home, other_home) + alike(away, other_away)) / 2
                crossed = (alike(home, other_away) + alike(away, other_home)) / 2
                if round(max(straight, crossed), 6) >= 0.75:
                    scores[a, b] = round(max(straight, crossed), 6), crossed > straight
    best_b = lambda a: min((-s, b) for (x, b), (s, _) in scores.items() if x == a)[1]
    best_a = lambda b: min((-s, a) for (a, x), (s, _) in scores.items() if x == b)[1]
    return {(a, b, *found) for (a, b), found in scores.items() if best_b(a) == b and best_a(b) == a}


@SCALES
def test_fixture_links_equal_a_plain_search(spark, data_root, scale):
    path = os.path.join(data_root, scale)
    catalog = queries.fixture_catalog(spark, path).withColumn("kickoff", parse_instant(F.col("startDate")))
    rows = [tuple(r) for r in catalog.select("source", "matchId", "participant1", "participant2", "kickoff", "competition").collect()]
    got = {(r.a_match_id, r.b_match_id, r.score, r.swapped) for r in analysis.fixture_crosswalk(spark, path).collect()}
    assert got == plain_links(rows) and got


def test_fixture_links_with_ties_and_swapped_sides(spark):
    rows = [("book_a", "1", "Real Óso", "  Union  Bern"), ("book_a", "2", "Real Oso", "Union Bern"), ("book_b", "9", "UNION BERN", "real oso"),
            ("book_b", "8", "Union Bern", "Real Oso"), ("book_b", "7", "", ""), ("book_a", "3", "", ""), ("book_a", "4", None, "x"), ("book_b", "6", "Lok", "Dinamo")]
    table = spark.createDataFrame([(*r, "2026-09-01T10:00:00Z", "Cup") for r in rows], "source string, matchId string, participant1 string, "
                                  "participant2 string, startDate string, competition string")
    got = {(r.a_match_id, r.b_match_id, r.swapped) for r in link_fixtures(table, "book_a", "book_b").collect()}
    assert got == {("1", "8", True), ("3", "7", False)}  # 2 prefers 8 too, which prefers 1


def plain_backtest(rows: list) -> dict:
    """``rows``: (offer, market or None, captured_at, odds); replays every instant."""
    standing, bets = {}, {}
    by_time = defaultdict(dict)
    for offer, market, at, odds in rows:
        by_time[at][offer] = market, odds
    for at in sorted(by_time):
        standing.update(by_time[at])
        for market in {m for m, _ in by_time[at].values()} - {None} - set(bets):
            held = [(offer[0], *odds) for offer, (m, odds) in standing.items() if m == market]
            least = min((1 / a[1] + 1 / b[2] for a in held for b in held if a[0] != b[0]), default=2)
            if round(least, 9) < 1:
                bets[market] = at, market[2], 100 * (1 / least - 1)
    days = {}
    for day in {at.date() for at, _, _ in bets.values()}:
        own = [profit for at, _, profit in bets.values() if at.date() == day]
        midnight = dt.datetime.combine(day, dt.time(), UTC)
        moments = {midnight} | {at for at, _, _ in bets.values() if at.date() == day}
        peak = max(sum(100 for at, until, _ in bets.values() if at <= moment < until) for moment in moments)
        days[day] = len(own), 100 * len(own), round(sum(own), 6), peak
    return days


@SCALES
def test_backtest_equals_a_replay_of_all_crawls(spark, data_root, scale):
    path, rows = os.path.join(data_root, scale), []
    quotes = queries.history.with_kickoff(queries.quotes(spark, path))
    utc = lambda t: t and t.replace(tzinfo=UTC)
    for r in quotes.collect():
        good = r.criteria is not None and r.odds and len(r.odds) == 2 and all(o and o > 0 for o in r.odds) and r.kickoff and r.captured_at < r.kickoff
        market = (r.participant1, r.participant2, utc(r.kickoff), r.criteria, r.line) if good else None
        rows.append(((r.source, r.matchId, r.betId), market, utc(r.captured_at), r.odds))
    got = {r.day: (r.bets, r.staked, round(r.profit, 6), r.peak_tied_up) for r in analysis.arbitrage_backtest(spark, path).collect()}
    assert got == plain_backtest(rows) and got


def test_backtest_forgets_withdrawn_prices_and_carries_money_over(spark):
    start, kickoff = dt.datetime(2026, 9, 1, 12), "2026-09-03T12:00:00Z"

    def quote(source, bet, hours, odds, home="H"):
        return source, "m", bet, home, "A", "[Yes, No]", "BTTS", odds, kickoff, start + dt.timedelta(hours=hours)

    rows = [quote("book_a", "1", 0, [2.5, 1.5]), quote("book_a", "1", 1, [1.5, 1.5]), quote("book_b", "2", 2, [1.5, 2.5]),  # never both
            quote("book_a", "3", 0, [2.5, 1.5], "G"), quote("book_b", "4", 0, [1.5, 2.5], "G"), quote("book_b", "4", 0, [1.5, 2.5], "G"),
            quote("book_a", "5", 30, [2.5, 2.5], None), quote("book_b", "6", 30, [2.0, 2.5], None), quote("book_a", "7", 5, [9.0, 9.0], "alone")]
    table = spark.createDataFrame(rows, "source string, matchId string, betId string, participant1 string, participant2 string, line string, "
                                        "criteria string, odds array<double>, startDate string, captured_at timestamp")
    got = [(r.day.day, r.bets, round(r.profit, 6), r.peak_tied_up) for r in backtest(table).orderBy("day").collect()]
    assert got == [(1, 1, 25.0, 100.0), (2, 1, 25.0, 200.0)]


def test_backtest_reads_each_quote_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def counted(row):
        seen.add(1)
        return row

    at = dt.datetime(2026, 9, 1, 12)
    rows = [(source, "m", str(i), "H", str(i), "[Yes, No]", "BTTS", odds, "2026-09-03T12:00:00Z", at)
            for i in range(20) for source, odds in (("book_a", [2.5, 1.5]), ("book_b", [1.5, 2.5]))]
    table = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(counted), "source string, matchId string, betId string, participant1 string, "
                                  "participant2 string, line string, criteria string, odds array<double>, startDate string, captured_at timestamp")
    assert [r.bets for r in backtest(table).collect()] == [20] and seen.value == len(rows)


@SCALES
def test_value_bets_equal_bisection(spark, data_root, scale):
    path, markets = os.path.join(data_root, scale), defaultdict(list)
    latest = queries.history.with_kickoff(queries.latest_quotes(spark, path, carry=("startDate",)))
    for r in latest.collect():
        if r.criteria is not None and r.kickoff and r.odds and len(r.odds) == 2 and all(o and o > 1 for o in r.odds):
            low, high = 0.0, 1e6
            for _ in range(200):
                k = (low + high) / 2
                low, high = (k, high) if r.odds[0]**-k + r.odds[1]**-k > 1 else (low, k)
            markets[r.participant1, r.participant2, r.kickoff, r.criteria, r.line].append((r, [o**-low for o in r.odds]))
    want = {}
    for quotes in markets.values():
        for r, _ in quotes:
            others = [fair for other, fair in quotes if other.source != r.source]
            for i in range(2 if others else 0):
                edge = r.odds[i] * sum(f[i] for f in others) / len(others) - 1
                if round(edge, 9) > 0:
                    want[r.source, r.matchId, r.betId, i + 1] = round(edge, 7)
    got = {(r.source, r.matchId, r.betId, r.outcome): round(r.edge, 7) for r in analysis.value_bets(spark, path).collect()}
    assert got.keys() == want.keys() and got == pytest.approx(want, abs=2e-7) and got


def test_alias_switch_needs_no_event_links(spark, data_root, scratch_dir):
    whole = os.path.join(data_root, "sf0.001")
    for name in ("book_a_offers", "book_b_offers", "market_aliases", "alias_entries"):
        os.symlink(f"{whole}/{name}.parquet", f"{scratch_dir}/{name}.parquet")
    assert {r.change for r in analysis.alias_switch_report(spark, scratch_dir).collect()} <= {"kept", "lost", "gained"}
