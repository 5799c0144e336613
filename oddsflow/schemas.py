"""Declared schemas for every stored dataset.

Nothing in the library infers a schema: inference costs a full pass over the
input and resolves columns differently from batch to batch (a batch in which no
outcome carries a ``line`` would lose the column).  Every read names one of the
schemas below.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

# --- stored tables -----------------------------------------------------------

API_PAYLOADS_DDL = (
    "payload_id STRING, source STRING, kind STRING, captured_at TIMESTAMP, body STRING"
)

# One market of a fixture-shaped feed: option names carry the line ("Over 2,5"),
# prices are decimal.
BOOK_A_MARKET_DDL = (
    "STRUCT<id: BIGINT, name: STRUCT<value: STRING>, "
    "options: ARRAY<STRUCT<name: STRUCT<value: STRING>, price: STRUCT<odds: DOUBLE>>>>"
)

# One bet offer of an event-shaped feed: odds and lines are integers in thousandths.
BOOK_B_MARKET_DDL = (
    "STRUCT<id: BIGINT, criterion: STRUCT<englishLabel: STRING>, "
    "betOfferType: STRUCT<englishName: STRING>, "
    "outcomes: ARRAY<STRUCT<englishLabel: STRING, odds: BIGINT, line: BIGINT>>>"
)

BOOK_A_OFFERS_DDL = (
    "matchId STRING, matchName STRING, participant1 STRING, participant2 STRING, "
    "startDate STRING, cutOffDate STRING, sport STRING, stage STRING, competition STRING, "
    f"region STRING, betId BIGINT, rawData {BOOK_A_MARKET_DDL}, "
    "captured_at TIMESTAMP, landed_at TIMESTAMP"
)

BOOK_B_OFFERS_DDL = (
    "matchId BIGINT, matchName STRING, participant1 STRING, participant2 STRING, "
    "startDate STRING, sport STRING, stage STRING, competition STRING, region STRING, "
    f"betId BIGINT, rawData {BOOK_B_MARKET_DDL}, captured_at TIMESTAMP, landed_at TIMESTAMP"
)

MARKET_ALIASES_DDL = "source STRING, label STRING, criteria STRING"

ALIAS_ENTRIES_DDL = "entry_id BIGINT, source STRING, name STRING, offer_type STRING, criteria STRING"

BOOKMAKERS_DDL = (
    "source STRING, display_name STRING, feed_format STRING, link_prefix STRING, "
    "odds_unit STRING"
)

EVENTS_DDL = (
    "event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING, value DOUBLE, "
    "props STRING"
)

TABLE_DDL = {
    "api_payloads": API_PAYLOADS_DDL,
    "book_a_offers": BOOK_A_OFFERS_DDL,
    "book_b_offers": BOOK_B_OFFERS_DDL,
    "market_aliases": MARKET_ALIASES_DDL,
    "alias_entries": ALIAS_ENTRIES_DDL,
    "bookmakers": BOOKMAKERS_DDL,
    "events": EVENTS_DDL,
}

# --- response bodies ---------------------------------------------------------
# Ids are read as STRING: the JSON reader keeps a number's JSON text for a string
# field, so "2:17" and 1000000000004 both survive as text.

BOOK_A_LISTING_DDL = "fixtures ARRAY<STRUCT<id: STRING>>"

BOOK_B_LISTING_DDL = "events ARRAY<STRUCT<event: STRUCT<id: STRING>>>"

BOOK_A_DETAIL_DDL = (
    "fixture STRUCT<"
    "id: STRING, name: STRUCT<value: STRING>, startDate: STRING, cutOffDate: STRING, "
    "stage: STRING, region: STRUCT<code: STRING>, sport: STRUCT<name: STRUCT<value: STRING>>, "
    "competition: STRUCT<name: STRUCT<value: STRING>>, "
    "participants: ARRAY<STRUCT<name: STRUCT<value: STRING>>>, "
    "optionMarkets: ARRAY<STRUCT<id: STRING, name: STRUCT<value: STRING>, "
    "options: ARRAY<STRUCT<name: STRUCT<value: STRING>, price: STRUCT<odds: DOUBLE>>>>>>"
)

BOOK_B_DETAIL_DDL = (
    "events ARRAY<STRUCT<id: STRING, name: STRING, homeName: STRING, awayName: STRING, "
    "start: STRING, sport: STRING, state: STRING, `group`: STRING, "
    "path: ARRAY<STRUCT<englishName: STRING>>>>, "
    "betOffers ARRAY<STRUCT<id: STRING, criterion: STRUCT<englishLabel: STRING>, "
    "betOfferType: STRUCT<englishName: STRING>, "
    "outcomes: ARRAY<STRUCT<englishLabel: STRING, odds: BIGINT, line: BIGINT>>>>"
)

# --- stage outputs -------------------------------------------------------------

RAW_OFFER_A_DDL = (
    "payload_id STRING, matchId STRING, matchName STRING, participant1 STRING, "
    "participant2 STRING, startDate STRING, cutOffDate STRING, sport STRING, stage STRING, "
    f"competition STRING, region STRING, betId STRING, rawData {BOOK_A_MARKET_DDL}"
)

RAW_OFFER_B_DDL = (
    "payload_id STRING, matchId STRING, matchName STRING, participant1 STRING, "
    "participant2 STRING, startDate STRING, sport STRING, stage STRING, competition STRING, "
    f"region STRING, betId STRING, rawData {BOOK_B_MARKET_DDL}"
)

QUOTE_A_DDL = (
    "source STRING, matchId STRING, betId STRING, participant1 STRING, participant2 STRING, "
    "sport STRING, competition STRING, criteria STRING, line STRING, odds ARRAY<DOUBLE>"
)

QUOTE_B_DDL = QUOTE_A_DDL + ", betType STRING, hash INT"

# Both bookmakers' stored quotes read as one relation; book_a rows have null
# betType and hash.
QUOTE_DDL = QUOTE_B_DDL

OPPORTUNITY_DDL = (
    "participant1 STRING, participant2 STRING, line STRING, criteria STRING, "
    "grouped_odds ARRAY<ARRAY<DOUBLE>>, sources ARRAY<STRING>, matchIds ARRAY<STRING>, "
    "urls ARRAY<STRING>, arbitrage DOUBLE, sport STRING"
)

QUARANTINE_DDL = (
    "payload_id STRING, source STRING, kind STRING, captured_at TIMESTAMP, body STRING, "
    "reason STRING"
)

MATCH_KEY = ["participant1", "participant2", "line", "criteria"]


def struct_type(ddl: str) -> StructType:
    """Parse a DDL column list into a StructType."""
    return StructType.fromDDL(ddl)
