"""Approximate queries stay within their stated error against exact counts."""

import math
import os

import pytest

from compare import duck_connect
from oddsflow.plans import queries
from oddsflow.plans.reference_sql import LINKS_CTE, MATCH_KEY, QUOTES_CTE, pairing_sql

OFFERS = """(SELECT 'book_a' AS source, CAST(matchId AS VARCHAR) AS matchId, competition, participant1,
                    participant2 FROM book_a_offers
             UNION ALL SELECT 'book_b', CAST(matchId AS VARCHAR), competition, participant1, participant2
             FROM book_b_offers)"""


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_fixture_estimates(spark, data_root, scale):
    path = os.path.join(data_root, scale)
    exact = {(s, c): n for s, c, n in duck_connect(path).sql(
        f"SELECT source, competition, count(DISTINCT matchId) FROM {OFFERS} GROUP BY ALL").fetchall()}
    got = {(r.source, r.competition): r.fixtures_estimate
           for r in queries.approx_fixtures_per_competition(spark, path).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        if n <= 100:
            assert got[key] == n
        else:
            assert abs(got[key] - n) <= 0.06 * n


def test_busiest_teams(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    con = duck_connect(path)
    counts = con.sql(f"""SELECT source, team, count(*) FROM (
        SELECT source, participant1 AS team FROM {OFFERS} UNION ALL SELECT source, participant2 FROM {OFFERS})
        WHERE team IS NOT NULL GROUP BY ALL""").fetchall()
    totals = {}
    for s, _, n in counts:
        totals[s] = totals.get(s, 0) + n
    got = {(r.source, r.team): r.appearances_estimate for r in queries.approx_busiest_teams(spark, path).collect()}
    for s, t, n in counts:
        if n >= 0.01 * totals[s]:
            assert (s, t) in got
        if n < 0.005 * totals[s]:
            assert (s, t) not in got
        if (s, t) in got:
            assert abs(got[(s, t)] - n) <= 0.001 * totals[s]


def test_margin_quantiles_rank_error(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    con = duck_connect(path)
    sql = "WITH " + QUOTES_CTE + "," + LINKS_CTE + "," + pairing_sql("SELECT * FROM quotes", MATCH_KEY) + """
        SELECT criteria, list_sort(list(arbitrage)) FROM pairs WHERE arbitrage IS NOT NULL GROUP BY criteria"""
    values = dict(con.sql(sql).fetchall())
    got = queries.approx_margin_quantiles(spark, path).collect()
    assert {r.criteria for r in got} == set(values)
    for r in got:
        vals = values[r.criteria]
        n = len(vals)
        assert r.n == n
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, (r.criteria, q, v)
            best = min(abs(k - target) for k in ranks)
            assert best <= (0 if n <= 100 else 0.01 * n), (r.criteria, q, n, best)


def test_team_at_exactly_the_share_is_reported(spark):
    from oddsflow.operators.approx import busiest_teams

    # Made-up appearances: one team holds exactly 1% of 6,100.
    rows = [("s", "T1", None)] * 61 + [("s", f"X{i}", None) for i in range(6100 - 61)]
    df = spark.createDataFrame(rows, "source string, participant1 string, participant2 string")
    assert [r.team for r in busiest_teams(df, 0.01).collect()] == ["T1"]
