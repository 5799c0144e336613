"""A hot key (most rows in one market or one offer) changes no result."""

import datetime as dt

from builders import T0, a_offer, aliases, b_offer, book_a, book_b, bookmakers
from oddsflow.operators import history, reports
from oddsflow.operators.matching import find_opportunities
from oddsflow.operators.normalise import all_quotes


def hot_inputs(spark, copies=3000):
    hot_a = [a_offer("2:0", 1, "Hot FC", "Cold FC", "Total Goals", [("Over 2,5", 2.0 + i / 10000), ("Under 2,5", 1.8)],
                     captured=T0 + dt.timedelta(minutes=i)) for i in range(copies)]
    hot_b = [b_offer(900, 5, "Hot FC", "Cold FC", "Total Goals", "Over/Under",
                     [("Over", 1900, 2500), ("Under", 1900, 2500)])]
    cold_a = [a_offer(f"2:{i}", 10 + i, f"H{i}", f"A{i}", "Total Goals", [("Over 2,5", 2.1), ("Under 2,5", 1.7)])
              for i in range(1, 30)]
    cold_b = [b_offer(900 + i, 50 + i, f"H{i}", f"A{i}", "Total Goals", "Over/Under",
                      [("Over", 1900, 2500), ("Under", 2000, 2500)]) for i in range(1, 30)]
    return book_a(spark, hot_a + cold_a).repartition(16), book_b(spark, hot_b + cold_b)


def test_hot_market_is_dropped_and_others_pair(spark):
    a, b = hot_inputs(spark)
    quotes = all_quotes(a, b, aliases(spark))
    opps = find_opportunities(quotes, bookmakers(spark)).collect()
    assert len(opps) == 29
    assert all(r.participant1 != "Hot FC" for r in opps)
    dropped = reports.discarded_group_report(quotes).collect()
    hot = [r for r in dropped if r.participant1 == "Hot FC"]
    assert len(hot) == 1 and hot[0].reason == "too_many" and hot[0].quotes == 3001
    assert hot[0].sources == ["book_a", "book_b"]


def test_latest_quote_of_a_hot_offer_pairs(spark):
    a, b = hot_inputs(spark)
    latest = history.latest_per_offer(all_quotes(a, b, aliases(spark)))
    hot = latest.where("matchId = '2:0'").collect()
    assert len(hot) == 1 and hot[0].odds == [2.0 + 2999 / 10000, 1.8]
    opps = find_opportunities(latest, bookmakers(spark)).collect()
    assert len(opps) == 30
    assert any(r.participant1 == "Hot FC" for r in opps)
