"""Normalisation and the flagship pairing on hand-built offers."""

import pytest

from builders import a_offer, aliases, b_offer, book_a, book_b, bookmakers
from oddsflow.operators.matching import find_opportunities
from oddsflow.operators.normalise import all_quotes, event_quotes, fixture_quotes


def golden_offers(spark):
    a = book_a(spark, [a_offer("2:100", 11, "Alpha FC", "Beta FC", "Total Goals",
                               [("Over 2,5", 2.3), ("Under 2,5", 1.65)])])
    b = book_b(spark, [b_offer(200, 21, "Alpha FC", "Beta FC", "Total Goals", "Over/Under",
                               [("Over", 2000, 2500), ("Under", 1900, 2500)])])
    return a, b


def test_end_to_end_golden_case(spark):
    a, b = golden_offers(spark)
    opps = find_opportunities(all_quotes(a, b, aliases(spark)), bookmakers(spark)).collect()
    assert len(opps) == 1
    row = opps[0]
    assert row.line == "[2.5, 2.5]" and row.criteria == "GOALS_OU"
    assert row.grouped_odds == [[2.3, 1.65], [2.0, 1.9]]
    assert row.sources == ["book_a", "book_b"]
    assert row.matchIds == ["2:100", "200"]
    assert row.urls == ["https://a.example/e/2:100", "https://b.example/e/200"]
    assert row.arbitrage == pytest.approx(3.89016, abs=1e-5)
    assert row.sport == "Football"


def test_repeated_alias_rows_do_not_multiply_quotes(spark):
    a, _ = golden_offers(spark)
    quotes = fixture_quotes(a, aliases(spark)).collect()
    assert len(quotes) == 1 and quotes[0].criteria == "GOALS_OU"


def test_alias_lookup_is_exact(spark):
    # The alias has a trailing space; the feed label does not, so it stays unmapped.
    a = book_a(spark, [a_offer("2:1", 1, "Alpha", "Beta", "Alpha Total Goals",
                               [("Over 1,5", 1.9), ("Under 1,5", 1.9)])])
    q = fixture_quotes(a, aliases(spark)).first()
    assert q.label == "Team 1 Total Goals" and q.criteria is None


def test_event_quote_fields(spark):
    b = book_b(spark, [b_offer(7, 9, "Alpha FC", "Beta FC", "Alpha FC Total Goals", "Over/Under",
                               [("Over", 1850, 1500), ("Under", 0, 1500), ("X", None, None)],
                               competition="League 0")])
    q = event_quotes(b, aliases(spark)).first()
    assert q.label == "Total Goals by Team 1 Over/Under" or q.label == "Team 1 Total Goals Over/Under"
    assert q.odds == [1.85]
    assert q.line == "[1.5, 1.5]"
    assert q.matchId == "7" and q.betId == "9" and q.betType == "Over/Under"


def pair_count(spark, a_rows, b_rows):
    a = book_a(spark, a_rows) if a_rows else book_a(spark, [])
    b = book_b(spark, b_rows) if b_rows else book_b(spark, [])
    return find_opportunities(all_quotes(a, b, aliases(spark)), bookmakers(spark)).count()


def test_group_rules(spark):
    a1 = a_offer("2:1", 1, "H", "A", "Total Goals", [("Over 2,5", 2.0), ("Under 2,5", 1.8)])
    a2 = a_offer("2:1", 2, "H", "A", "Total Goals", [("Over 2,5", 2.1), ("Under 2,5", 1.7)])
    b1 = b_offer(5, 3, "H", "A", "Total Goals", "Over/Under", [("Over", 2000, 2500), ("Under", 1800, 2500)])
    b_swapped = b_offer(5, 3, "A", "H", "Total Goals", "Over/Under",
                        [("Over", 2000, 2500), ("Under", 1800, 2500)])
    b_whole = b_offer(5, 4, "H", "A", "Total Goals", "Over/Under",
                      [("Over", 2000, 10000), ("Under", 1800, 10000)])
    a_whole = a_offer("2:1", 4, "H", "A", "Total Goals", [("Over 10", 2.0), ("Under 10", 1.8)])
    assert pair_count(spark, [a1], [b1]) == 1
    assert pair_count(spark, [a1], []) == 0                 # one quote
    assert pair_count(spark, [a1, a2], []) == 0             # two from one source
    assert pair_count(spark, [a1, a2], [b1]) == 0           # three quotes
    assert pair_count(spark, [a1], [b_swapped]) == 0        # home and away swapped
    assert pair_count(spark, [a_whole], [b_whole]) == 0     # "[10, 10]" vs "[10.0, 10.0]"


def test_yes_no_order_matters(spark):
    a = a_offer("2:1", 1, "H", "A", "Both Teams Score", [("Yes", 2.0), ("No", 1.8)])
    b = b_offer(5, 3, "H", "A", "Both Teams To Score", "Yes/No", [("No", 2000, None), ("Yes", 1800, None)])
    b_same = b_offer(5, 3, "H", "A", "Both Teams To Score", "Yes/No", [("Yes", 2000, None), ("No", 1800, None)])
    assert pair_count(spark, [a], [b]) == 0
    assert pair_count(spark, [a], [b_same]) == 1


def test_null_keys_group_together(spark):
    # Markets without options or outcomes have a null line; null keys are equal when grouping.
    a = a_offer("2:1", 1, "H", "A", "Total Goals", None)
    b = b_offer(5, 3, "H", "A", "Total Goals", "Over/Under", None)
    priced = a_offer("2:2", 2, "H2", "A2", "Total Goals", [("Over 2,5", 2.0), ("Under 2,5", 1.8)])
    priced_b = b_offer(6, 4, "H2", "A2", "Total Goals", "Over/Under",
                       [("Over", 2000, 2500), ("Under", 1800, 2500)])
    rows = find_opportunities(all_quotes(book_a(spark, [a, priced]), book_b(spark, [b, priced_b]),
                                         aliases(spark)), bookmakers(spark)).collect()
    assert len(rows) == 2
    assert rows[0].arbitrage is not None
    assert rows[1].line is None and rows[1].arbitrage is None  # null margins rank last


def test_result_independent_of_partitioning(spark):
    rows = []
    for i in range(40):
        rows.append(a_offer(f"2:{i}", i, f"H{i}", f"A{i}", "Total Goals",
                            [("Over 2,5", 1.5 + i / 100), ("Under 2,5", 2.5 - i / 100)]))
    brow = [b_offer(1000 + i, i, f"H{i}", f"A{i}", "Total Goals", "Over/Under",
                    [("Over", 1600 + 10 * i, 2500), ("Under", 2300 - 5 * i, 2500)]) for i in range(40)]
    a, b = book_a(spark, rows), book_b(spark, brow)
    base = find_opportunities(all_quotes(a, b, aliases(spark)), bookmakers(spark)).collect()
    shuffled = find_opportunities(all_quotes(a.repartition(7), b.repartition(3), aliases(spark)),
                                  bookmakers(spark)).collect()
    assert base == shuffled and len(base) == 40
    margins = [r.arbitrage for r in base]
    assert margins == sorted(margins, reverse=True)
