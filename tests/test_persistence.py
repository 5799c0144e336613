"""Positive-margin spells against a brute-force walk of each market's crawl timeline."""

import datetime as dt
import os
from collections import defaultdict

import pytest

from oddsflow.operators.persistence import positive_spells
from oddsflow.plans import queries


def margin(a, b):
    if not a or not b or any(x is None or x <= 0 for x in a + b):
        return None
    hi, lo = (max(a), min(b)) if max(a) > max(b) else (max(b), min(a))
    return 100.0 - 100.0 * (1.0 / hi + 1.0 / lo)


def brute_force_spells(rows):
    """rows: crawls (key, source, offer, captured_at, odds), each crawl once; keys end with the market code."""
    crawls = defaultdict(dict)
    for key, source, offer, at, odds in rows:
        crawls[source, offer][at] = key, odds
    instants, members = defaultdict(set), defaultdict(dict)
    for offer, times in crawls.items():
        for at, after in zip(sorted(times), [*sorted(times)[1:], None]):
            instants[times[at][0]] |= {at, after} - {None}
            members[times[at][0]][offer] = times
    result = {}
    for key in instants:
        states = []
        for at in sorted(instants[key]) if key[3] is not None else ():
            standing = []
            for (source, _), times in members[key].items():
                known = [t for t in times if t <= at]
                if known and times[max(known)][0] == key:
                    standing.append((source, times[max(known)][1]))
            pair = len(standing) == 2 and standing[0][0] != standing[1][0]
            m = margin(*(odds for _, odds in sorted(standing, key=lambda s: s[0]))) if pair else None
            states.append((at, m is not None and m > 0, m))
        spells = []
        for i, (at, positive, m) in enumerate(states):
            if positive and (i == 0 or not states[i - 1][1]):
                j = i
                peak = m
                while j + 1 < len(states) and states[j + 1][1]:
                    j += 1
                    peak = max(peak, states[j][2])
                closed = states[j + 1][0] if j + 1 < len(states) else None
                spells.append((at, closed, j - i + 1, round(peak, 9)))
        if spells:
            result[key] = spells
    return result


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_spells_match_brute_force(spark, data_root, scale):
    path = os.path.join(data_root, scale)
    q = queries.quotes(spark, path)
    crawls = (q.select("participant1", "participant2", "line", "criteria", "source", "matchId", "betId",
                       "captured_at", "odds").distinct().collect())
    rows = [((r.participant1, r.participant2, r.line, r.criteria), r.source, (r.matchId, r.betId),
             r.captured_at, list(r.odds) if r.odds is not None else None) for r in crawls]
    want = brute_force_spells(rows)
    got = defaultdict(list)
    for r in queries.opportunity_persistence(spark, path).collect():
        got[(r.participant1, r.participant2, r.line, r.criteria)].append(
            (r.opened_at, r.closed_at, r.crawls_open, round(r.peak_arbitrage, 9)))
        assert r.still_open == (r.closed_at is None)
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in want.items()}


def test_spell_ends_when_an_offer_changes_its_line(spark):
    def crawl(source, line, hour, odds):
        return ("H", "A", line, "GOALS", source, "m", f"bet-{source}", odds, dt.datetime(2026, 9, 1, hour))

    rows = [crawl("book_a", "2.5", 1, [2.2, 2.1]), crawl("book_b", "2.5", 2, [2.3, 2.2]),
            crawl("book_b", "3.5", 4, [2.3, 2.2]), crawl("book_a", "2.5", 6, [2.2, 2.1])]
    quotes = spark.createDataFrame(rows, "participant1 STRING, participant2 STRING, line STRING, criteria STRING, "
                                         "source STRING, matchId STRING, betId STRING, odds ARRAY<DOUBLE>, captured_at TIMESTAMP")
    spell, = positive_spells(quotes).collect()
    assert (spell.line, spell.open_seconds, spell.crawls_open, spell.still_open) == ("2.5", 7200, 1, False)


def test_market_that_a_second_offer_joins_for_a_while(spark):
    def crawl(source, bet, line, hour):
        return ("H", "A", line, "GOALS", source, "m", bet, [2.3, 2.2], dt.datetime(2026, 9, 1, hour))

    rows = [crawl("book_a", "1", "2.5", 1), crawl("book_b", "2", "2.5", 2), crawl("book_b", "3", "2.5", 3), crawl("book_b", "3", "3.5", 5)]
    quotes = spark.createDataFrame(rows, "participant1 STRING, participant2 STRING, line STRING, criteria STRING, "
                                         "source STRING, matchId STRING, betId STRING, odds ARRAY<DOUBLE>, captured_at TIMESTAMP")
    spells = sorted((r.opened_at.hour, r.still_open) for r in positive_spells(quotes).collect())
    assert spells == [(2, False), (5, True)]


def test_standing_prices_are_never_broadcast(spark, data_root):
    spells = queries.opportunity_persistence(spark, os.path.join(data_root, "sf0.001"))
    assert "BroadcastHashJoin" not in spells._jdf.queryExecution().executedPlan().toString()
