"""Small hand-built inputs for operator tests.  All names, ids and prices are made up."""

from __future__ import annotations

import datetime as dt

from oddsflow.schemas import (
    BOOK_A_OFFERS_DDL,
    BOOK_B_OFFERS_DDL,
    BOOKMAKERS_DDL,
    MARKET_ALIASES_DDL,
)

T0 = dt.datetime(2026, 9, 1, 12, 0, 0)


def a_offer(match_id, bet_id, home, away, label, options, captured=T0, landed=None,
            start="2026-09-02T18:00:00Z", sport="Football", competition="League 0"):
    """One fixture-shaped offer; ``options`` is a list of (name, odds) pairs."""
    opts = None if options is None else [
        {"name": {"value": n}, "price": None if o is None else {"odds": o}} for n, o in options]
    return (match_id, f"{home} - {away}", home, away, start, start, sport, "PreMatch", competition,
            "EX", bet_id, {"id": bet_id, "name": {"value": label}, "options": opts},
            captured, landed or captured)


def b_offer(match_id, bet_id, home, away, criterion, bet_type, outcomes, captured=T0, landed=None,
            start="2026-09-02T18:00:00Z", sport="FOOTBALL", competition="League 0"):
    """One event-shaped offer; ``outcomes`` is a list of (label, odds_milli, line_milli)."""
    outs = None if outcomes is None else [
        {"englishLabel": lb, "odds": o, "line": ln} for lb, o, ln in outcomes]
    return (match_id, f"{home} - {away}", home, away, start, sport, "NOT_STARTED", competition,
            "Region", bet_id, {"id": bet_id, "criterion": {"englishLabel": criterion},
                               "betOfferType": {"englishName": bet_type}, "outcomes": outs},
            captured, landed or captured)


def book_a(spark, rows):
    return spark.createDataFrame(rows, BOOK_A_OFFERS_DDL)


def book_b(spark, rows):
    return spark.createDataFrame(rows, BOOK_B_OFFERS_DDL)


ALIASES = [
    ("book_a", "Total Goals", "GOALS_OU"),
    ("book_a", "Total Goals", "GOALS_OU"),
    ("book_a", "Team 1 Total Goals ", "HOME_GOALS_OU"),
    ("book_a", "Both Teams Score", "BTTS"),
    ("book_a", "Team 1 Clean Sheet", "HOME_WIN_TO_NIL"),
    ("book_b", "Total Goals Over/Under", "GOALS_OU"),
    ("book_b", "Both Teams To Score Yes/No", "BTTS"),
    ("book_b", "Total Goals by Team 1 Over/Under", "HOME_GOALS_OU"),
]


def aliases(spark, rows=None):
    return spark.createDataFrame(rows or ALIASES, MARKET_ALIASES_DDL)


def bookmakers(spark):
    return spark.createDataFrame([
        ("book_a", "Book A", "fixture", "https://a.example/e/", "decimal"),
        ("book_b", "Book B", "event", "https://b.example/e/", "decimal_milli"),
        ("book_c", "Book C", None, None, None),
    ], BOOKMAKERS_DDL)
