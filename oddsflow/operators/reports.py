"""Operational reports over offers, quotes, alias tables and opportunities.

Each report is one DataFrame-to-DataFrame function.  Distinct counts are
computed as two-level aggregations (first per distinct value, then per group)
so every stage combines map-side; lists in the output are bounded by what the
output itself must hold (bookmakers, distinct kick-off texts, line numbers).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oddsflow.functions.odds import arbitrage_margin, overround, two_positive_prices
from oddsflow.functions.text import first_line_number
from oddsflow.functions.time import parse_instant, seconds_between, utc_date
from oddsflow.operators.dimensions import with_event_url
from oddsflow.operators.matching import qualifies
from oddsflow.schemas import MATCH_KEY

FIXTURE = "book_a"
EVENT = "book_b"


# --- alias table --------------------------------------------------------------

def alias_table_audit(aliases: DataFrame) -> DataFrame:
    """Alias entries that silently lose or corrupt matches, with their issues.

    ``repeated``: the row occurs more than once; ``conflict``: its label maps to
    another code too; ``whitespace``: leading/trailing white space or a doubled
    space; ``shared_code``: another label of the source maps to the same code.
    """
    rows = aliases.groupBy("source", "label", "criteria").agg(F.count(F.lit(1)).alias("copies"))
    by_label = Window.partitionBy("source", "label")
    by_code = Window.partitionBy("source", "criteria")
    flagged = (rows
               .withColumn("codes", F.count(F.lit(1)).over(by_label))
               .withColumn("labels", F.count(F.lit(1)).over(by_code)))
    issues = F.array(
        F.when(F.col("codes") > 1, F.lit("conflict")),
        F.when(F.col("copies") > 1, F.lit("repeated")),
        F.when(F.col("labels") > 1, F.lit("shared_code")),
        F.when(F.col("label").rlike(r"^\s|\s$|  "), F.lit("whitespace")))
    return (flagged.withColumn("issues", F.filter(issues, lambda x: x.isNotNull()))
            .where(F.size("issues") > 0)
            .select("source", "label", "criteria", "issues"))


def shared_market_codes(aliases: DataFrame, sources: Sequence[str] = (FIXTURE, EVENT)) -> DataFrame:
    """Per market code, each bookmaker's labels for it and whether it can ever pair."""
    a, b = sources
    grouped = aliases.groupBy("criteria").agg(
        F.array_sort(F.collect_set(F.when(F.col("source") == a, F.col("label")))).alias(f"{a}_labels"),
        F.array_sort(F.collect_set(F.when(F.col("source") == b, F.col("label")))).alias(f"{b}_labels"))
    return grouped.withColumn(
        "pairable", (F.size(f"{a}_labels") > 0) & (F.size(f"{b}_labels") > 0))


def normalised_label(label: Column) -> Column:
    """Label compared loosely: trimmed, runs of spaces collapsed, lower case."""
    return F.lower(F.regexp_replace(F.trim(label), " +", " "))


def unmapped_label_report(quotes: DataFrame, aliases: DataFrame) -> DataFrame:
    """Market labels no alias maps, with volume and the likely intended alias."""
    unmapped = (quotes.where(F.col("label").isNotNull() & F.col("criteria").isNull())
                .groupBy("source", "label", "matchId").agg(F.count(F.lit(1)).alias("rows"))
                .groupBy("source", "label").agg(F.sum("rows").cast("bigint").alias("offers"),
                                                F.count(F.lit(1)).alias("fixtures")))
    near = (aliases.select(F.col("source").alias("alias_source"),
                           normalised_label(F.col("label")).alias("loose"),
                           F.col("label").alias("alias_label"))
            .groupBy("alias_source", "loose").agg(F.min("alias_label").alias("near_alias")))
    joined = unmapped.join(
        near, (F.col("source") == F.col("alias_source"))
        & (normalised_label(F.col("label")) == F.col("loose")), "left")
    return joined.select("source", "label", "offers", "fixtures", "near_alias")


# --- groups the flagship pairing discards or keeps --------------------------------

def source_counts(quotes: DataFrame, key: Sequence[str] = MATCH_KEY) -> DataFrame:
    """Per group: quote count and the ascending list of distinct sources (bounded by bookmakers)."""
    per_source = quotes.groupBy(*key, "source").agg(F.count(F.lit(1)).alias("rows"))
    return per_source.groupBy(*key).agg(
        F.sum("rows").cast("bigint").alias("quotes"),
        F.array_sort(F.collect_list("source")).alias("sources"))


def discarded_group_report(quotes: DataFrame, key: Sequence[str] = MATCH_KEY) -> DataFrame:
    """Mapped groups the flagship drops: single quote, same bookmaker twice, or too many."""
    groups = source_counts(quotes.where(F.col("criteria").isNotNull()), key)
    reason = (F.when(F.col("quotes") == 1, F.lit("single_quote"))
              .when((F.col("quotes") == 2) & (F.size("sources") == 1), F.lit("same_source"))
              .when(F.col("quotes") > 2, F.lit("too_many")))
    return (groups.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select(*key, "reason", "quotes", "sources"))


def criteria_pairing_rate(groups: DataFrame) -> DataFrame:
    """Per market code: quotes, groups, groups kept by the flagship rule, rate, positive pairs.

    ``groups`` is the output of ``matching.group_quotes`` over mapped quotes.
    """
    kept = qualifies(groups)
    margin = arbitrage_margin(F.col("first.odds"), F.col("last.odds"))
    return groups.groupBy("criteria").agg(
        F.sum("n").cast("bigint").alias("quotes"),
        F.count(F.lit(1)).alias("groups"),
        F.count(F.when(kept, 1)).alias("kept"),
        F.count(F.when(kept & (margin > 0), 1)).alias("positive"),
    ).select("criteria", "quotes", "groups", "kept",
             (F.col("kept") / F.col("groups")).alias("pairing_rate"), "positive")


# --- offers and crawls ----------------------------------------------------------------

def offer_issues(book_a: DataFrame, book_b: DataFrame) -> DataFrame:
    """Every offer row (repeats included) with the list of data rules it breaks.

    Both inputs are quotes carrying ``rawData``, ``startDate`` and ``criteria``.
    """
    def common(df: DataFrame) -> list[Column]:
        return [
            F.when(F.col("participant1").isNull() | F.col("participant2").isNull(), F.lit("null_team")),
            F.when(parse_instant(F.col("startDate")).isNull(), F.lit("bad_start")),
            F.when(F.coalesce(F.lower("sport") != "football", F.lit(True)), F.lit("not_football")),
            F.when(F.col("criteria").isNull(), F.lit("unmapped")),
        ]

    opts = F.col("rawData.options")
    a_rules = common(book_a) + [
        F.when(F.exists(opts, lambda o: o.isNull() | o["price"].isNull() | o["price"]["odds"].isNull()),
               F.lit("missing_price")),
        F.when(F.coalesce(F.size(opts) != 2, F.lit(True)), F.lit("not_two_way")),
    ]
    outs = F.col("rawData.outcomes")
    b_rules = common(book_b) + [
        F.when(F.exists(outs, lambda o: o.isNull() | o["odds"].isNull()), F.lit("missing_price")),
        F.when(F.exists(outs, lambda o: o["odds"] == 0), F.lit("zero_price")),
        F.when(F.coalesce(F.size(F.filter(outs, lambda o: o["odds"].isNotNull())) != 2, F.lit(True)),
               F.lit("not_two_way")),
    ]

    def tag(df: DataFrame, rules: list[Column]) -> DataFrame:
        issues = F.filter(F.array(*rules), lambda x: x.isNotNull())
        return df.select("source", "matchId", "betId", "captured_at", "landed_at",
                         "participant1", "participant2", "startDate", "sport", "label",
                         issues.alias("issues"), F.to_json(F.struct("*")).alias("offer"))

    return tag(book_a, a_rules).unionByName(tag(book_b, b_rules))


def offer_validation_counts(issues: DataFrame) -> DataFrame:
    """Rows per bookmaker breaking each rule (a row may count under several)."""
    return (issues.select("source", F.explode("issues").alias("issue"))
            .groupBy("source", "issue").agg(F.count(F.lit(1)).alias("rows")))


def late_arrival_report(offers: DataFrame, limit_seconds: int = 3600) -> DataFrame:
    """Per bookmaker and capture day: rows, rows landing later than the limit, worst delay."""
    delay = seconds_between(F.col("landed_at"), F.col("captured_at"))
    micros = F.unix_micros("landed_at") - F.unix_micros("captured_at")
    return (offers.select("source", utc_date(F.col("captured_at")).alias("day"),
                          delay.alias("delay"), micros.alias("delay_micros"))
            .groupBy("source", "day").agg(
                F.count(F.lit(1)).alias("rows"),
                F.count(F.when(F.col("delay_micros") > F.lit(limit_seconds * 1_000_000), 1)).alias("late_rows"),
                F.max("delay").alias("max_delay_seconds")))


def recrawl_report(offers: DataFrame) -> DataFrame:
    """Per bookmaker: replayed rows and re-crawled offers."""
    per_crawl = offers.groupBy("source", "matchId", "betId", "captured_at").agg(
        F.count(F.lit(1)).alias("rows"))
    per_offer = per_crawl.groupBy("source", "matchId", "betId").agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("crawls"))
    return per_offer.groupBy("source").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum("crawls").cast("bigint").alias("distinct_rows"),
        (F.sum("rows") - F.sum("crawls")).cast("bigint").alias("repeated_rows"),
        F.count(F.lit(1)).alias("offers"),
        F.count(F.when(F.col("crawls") > 1, 1)).alias("recrawled_offers"),
        F.max("crawls").cast("bigint").alias("max_crawls"))


def fixture_catalog(offers: DataFrame) -> DataFrame:
    """One current record per fixture and bookmaker, with first and last sighting.

    Metadata come from the row at the last capture with the smallest ``betId``.
    """
    meta = ["matchName", "participant1", "participant2", "startDate", "competition", "region"]
    per_offer = offers.groupBy("source", "matchId", "betId").agg(
        F.min("captured_at").alias("first_cap"),
        F.max(F.struct(F.col("captured_at"), *meta)).alias("latest"))
    per_fixture = per_offer.groupBy("source", "matchId").agg(
        F.min("first_cap").alias("first_seen"),
        F.max(F.struct(F.col("latest.captured_at").alias("cap"),
                       (-F.col("betId")).alias("neg_bet"),
                       F.col("latest").alias("row"))).alias("pick"),
        F.count(F.lit(1)).alias("offers"))
    return per_fixture.select(
        "source", "matchId", *[F.col(f"pick.row.{c}").alias(c) for c in meta],
        "first_seen", F.col("pick.cap").alias("last_seen"), "offers")


def market_depth_per_fixture(quotes: DataFrame) -> DataFrame:
    """Per bookmaker and fixture: markets, mapped markets, market codes, crawls and rows."""
    return quotes.groupBy("source", "matchId").agg(
        F.count_distinct("betId").alias("markets"),
        F.count_distinct(F.when(F.col("criteria").isNotNull(), F.col("betId"))).alias("mapped_markets"),
        F.count_distinct("criteria").alias("criteria_count"),
        F.count_distinct("captured_at").alias("crawls"),
        F.count(F.lit(1)).alias("rows"))


def fixture_coverage_by_competition(quotes: DataFrame) -> DataFrame:
    """Per competition and bookmaker: fixtures, offers and the mapped share of offers."""
    per_fixture = quotes.groupBy("source", "competition", "matchId").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("criteria").isNotNull(), 1)).alias("mapped"))
    return per_fixture.groupBy("source", "competition").agg(
        F.count(F.lit(1)).alias("fixtures"),
        F.sum("rows").cast("bigint").alias("offers"),
        (F.sum("mapped") / F.sum("rows")).alias("mapped_share"))


def cross_book_fixture_overlap(offers: DataFrame, sources: Sequence[str] = (FIXTURE, EVENT)) -> DataFrame:
    """Team pairings quoted by both bookmakers under the exact-name match identity, or by one."""
    a, b = sources
    pairs = (offers.where(F.col("participant1").isNotNull() & F.col("participant2").isNotNull())
             .groupBy("participant1", "participant2", "source", "matchId").count())
    grouped = pairs.groupBy("participant1", "participant2").agg(
        F.array_sort(F.collect_list(F.when(F.col("source") == a, F.col("matchId")))).alias("a_match_ids"),
        F.array_sort(F.collect_list(F.when(F.col("source") == b, F.col("matchId")))).alias("b_match_ids"))
    return grouped.withColumn("in_both", (F.size("a_match_ids") > 0) & (F.size("b_match_ids") > 0))


def line_ladder(quotes: DataFrame) -> DataFrame:
    """Distinct numeric lines per bookmaker, fixture and market code.

    Quotes without a numeric line are dropped after the aggregation (null numbers
    are skipped by it), so the line parsing runs once per quote instead of once
    in a pushed-down filter and again in the projection.  The list of lines is
    bounded by the output row itself.
    """
    numbered = (quotes.where(F.col("criteria").isNotNull())
                .select("source", "matchId", "criteria", "betId",
                        (first_line_number(F.col("line")) + F.lit(0.0)).alias("number")))
    grouped = numbered.groupBy("source", "matchId", "criteria").agg(
        F.array_sort(F.collect_set("number")).alias("lines"),
        F.count_distinct(F.when(F.col("number").isNotNull(), F.col("betId"))).alias("offers"))
    return grouped.where(F.size("lines") > 0)


def three_way_partial_offers(quotes: DataFrame) -> DataFrame:
    """Event-shaped offers listing more than two outcomes, grouped by market code and label."""
    outs = F.col("rawData.outcomes")
    rows = (quotes.where(F.size(outs) > 2)
            .select("criteria", "label", F.size(outs).alias("outcomes"),
                    F.exists(outs, lambda o: o["odds"].isNull() | (o["odds"] == 0)).alias("unpriced")))
    per_size = rows.groupBy("criteria", "label", "outcomes").agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("unpriced"), 1)).alias("unpriced_rows"))
    return per_size.groupBy("criteria", "label").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum("unpriced_rows").cast("bigint").alias("unpriced_rows"),
        F.array_sort(F.collect_list("outcomes")).alias("outcome_counts"))


def overround_daily(quotes: DataFrame) -> DataFrame:
    """Per bookmaker and capture day: mean overround of two-way quotes, each crawl once."""
    per_crawl = quotes.groupBy("source", "matchId", "betId", "captured_at").agg(
        F.min("odds").alias("odds"))
    q = per_crawl.where(two_positive_prices(F.col("odds")))
    return (q.select("source", utc_date(F.col("captured_at")).alias("day"),
                     overround(F.col("odds")).alias("overround"))
            .groupBy("source", "day").agg(F.count(F.lit(1)).alias("quotes"),
                                          F.avg("overround").alias("avg_overround")))


def event_links(offers: DataFrame, bookmakers: DataFrame) -> DataFrame:
    """Every fixture seen, with its bookmaker event link."""
    fixtures = offers.select("source", "matchId").distinct()
    return with_event_url(fixtures, bookmakers).select("source", "matchId", "url")
