"""Every named query: ``query(spark, tables_dir) -> DataFrame``.

``tables_dir`` is a folder holding the stored tables as ``<name>.parquet``.
Queries that stand for a production job (normalise, merge, export, crawl)
perform the job's writes into a fresh folder under the shared checkpoint root
and return what they stored; the analytical queries are lazy plans over the
tables and write nothing.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsflow.operators import alerts, approx, history, persistence, pricing, reports, teams
from oddsflow.operators.matching import (
    OPPORTUNITY_COLUMNS,
    find_opportunities,
    group_quotes,
    mapped_only,
    rank_order,
)
from oddsflow.operators.normalise import (
    EVENT_QUOTE_COLUMNS,
    EVENT_SOURCE,
    FIXTURE_SOURCE,
    QUOTE_COLUMNS,
    all_quotes,
    event_quotes,
    fixture_quotes,
)
from oddsflow.functions.text import numeric_line_key
from oddsflow.functions.time import parse_instant
from oddsflow.schemas import OPPORTUNITY_DDL
from oddsflow.session import fresh_run_dir
from oddsflow.sources import sinks
from oddsflow.sources import tables as T


# --- shared inputs ------------------------------------------------------------------

def quotes_a(spark: SparkSession, tables_dir: str) -> DataFrame:
    """book_a quotes, every crawl."""
    return fixture_quotes(T.book_a_offers(spark, tables_dir), T.market_aliases(spark, tables_dir))


def quotes_b(spark: SparkSession, tables_dir: str) -> DataFrame:
    """book_b quotes, every crawl."""
    return event_quotes(T.book_b_offers(spark, tables_dir), T.market_aliases(spark, tables_dir))


def quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both bookmakers' quotes, every crawl, with label, kick-off text and capture times."""
    return all_quotes(T.book_a_offers(spark, tables_dir), T.book_b_offers(spark, tables_dir),
                      T.market_aliases(spark, tables_dir))


def offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both offer tables' shared columns, ``matchId`` as text, tagged by source."""
    cols = ["matchId", "matchName", "participant1", "participant2", "startDate", "sport",
            "stage", "competition", "region", "betId", "captured_at", "landed_at"]

    def tag(df: DataFrame, source: str) -> DataFrame:
        return df.select(F.lit(source).alias("source"), *[
            F.col(c).cast("string").alias(c) if c == "matchId" else F.col(c) for c in cols])

    return tag(T.book_a_offers(spark, tables_dir), FIXTURE_SOURCE).unionByName(
        tag(T.book_b_offers(spark, tables_dir), EVENT_SOURCE))


def opportunities(spark: SparkSession, tables_dir: str, ranked: bool = False) -> DataFrame:
    """The flagship result as a lazy plan (no snapshot written)."""
    return find_opportunities(quotes(spark, tables_dir), T.bookmakers(spark, tables_dir),
                              ranked=ranked)


def latest_quotes(spark: SparkSession, tables_dir: str, as_of=None,
                  carry: tuple[str, ...] = ()) -> DataFrame:
    """The latest crawl of every offer, optionally as known at ``as_of``."""
    return history.latest_per_offer(quotes(spark, tables_dir), as_of, carry)


def capture_midpoint(df: DataFrame) -> dt.datetime:
    """Midpoint of the capture span, to the microsecond (default reference time)."""
    row = df.agg(F.min(F.unix_micros("captured_at")).alias("lo"),
                 F.max(F.unix_micros("captured_at")).alias("hi")).first()
    micros = (row["lo"] + row["hi"]) // 2
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)


def default_as_of(spark: SparkSession, tables_dir: str) -> dt.datetime:
    """Default reference time: midpoint of the offers' capture span."""
    return capture_midpoint(offers(spark, tables_dir))


def _ts(value: dt.datetime):
    return F.lit(value).cast("timestamp")


# --- stage jobs -------------------------------------------------------------------------


# --- latest quotes and time-aware pairing ----------------------------------------------

def latest_quote_per_offer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most recent crawl of every offer."""
    return latest_quotes(spark, tables_dir).select(*history.LATEST_COLUMNS)


def opportunities_from_latest_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship pairing on the latest crawl of each offer."""
    return find_opportunities(latest_quotes(spark, tables_dir), T.bookmakers(spark, tables_dir))


def upcoming_fixture_quotes(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None,
                            hours: int = 24) -> DataFrame:
    """Latest quotes, as known at ``as_of``, of fixtures kicking off in the next ``hours``."""
    as_of = as_of or default_as_of(spark, tables_dir)
    latest = latest_quotes(spark, tables_dir, _ts(as_of), carry=("startDate",))
    kickoff = parse_instant(F.col("startDate"))
    window_end = _ts(as_of) + F.make_dt_interval(F.lit(0), F.lit(hours))
    return (latest.withColumn("kickoff", kickoff)
            .where((F.col("kickoff") >= _ts(as_of)) & (F.col("kickoff") < window_end))
            .select("source", "matchId", "betId", "kickoff", "participant1", "participant2",
                    "criteria", "line", "odds", "captured_at"))


def point_in_time_opportunities(spark: SparkSession, tables_dir: str,
                                as_of: dt.datetime | None = None) -> DataFrame:
    """The snapshot as it would have looked at ``as_of``, from the quotes captured by then."""
    as_of = as_of or default_as_of(spark, tables_dir)
    latest = latest_quotes(spark, tables_dir, _ts(as_of), carry=("startDate",))
    live = latest.where(parse_instant(F.col("startDate")) >= _ts(as_of))
    return find_opportunities(live, T.bookmakers(spark, tables_dir))


def numeric_line_pairing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship pairing with numeric lines compared as numbers."""
    q = quotes(spark, tables_dir).withColumn("line", numeric_line_key(F.col("line")))
    return find_opportunities(q, T.bookmakers(spark, tables_dir))


def kickoff_aware_pairing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship pairing within one kick-off time."""
    q = history.with_kickoff(quotes(spark, tables_dir)).where(F.col("kickoff").isNotNull())
    key = ["participant1", "participant2", "kickoff", "line", "criteria"]
    return find_opportunities(q, T.bookmakers(spark, tables_dir), key=key)


# --- prices ----------------------------------------------------------------------------

def best_price_per_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best current price per market and outcome across bookmakers."""
    return pricing.best_price_per_outcome(latest_quotes(spark, tables_dir)).drop("quoting_sources")


def aligned_arbitrage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arbitrage from each outcome's best price across bookmakers."""
    return pricing.aligned_arbitrage(pricing.best_price_per_outcome(latest_quotes(spark, tables_dir)))


def arbitrage_stakes(spark: SparkSession, tables_dir: str, total_stake: float = 100.0) -> DataFrame:
    """Equal-payout stake split for every sure-profit market."""
    return pricing.arbitrage_stakes(aligned_arbitrage(spark, tables_dir), total_stake)


def best_price_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each bookmaker holds the best price on contested outcomes."""
    return pricing.best_price_share(pricing.best_price_per_outcome(latest_quotes(spark, tables_dir)))


def bookmaker_overround(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each bookmaker's margin per market code on its current prices."""
    return pricing.bookmaker_overround(latest_quotes(spark, tables_dir))


def overround_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each bookmaker's mean margin per capture day."""
    return reports.overround_daily(quotes(spark, tables_dir))


def price_gap_by_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far apart the two bookmakers' implied probabilities are on paired markets."""
    return pricing.price_gap_by_market(opportunities(spark, tables_dir))


def favourite_disagreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paired markets whose bookmakers disagree on the favourite, with the aligned margin."""
    return pricing.favourite_disagreement(opportunities(spark, tables_dir))


def top_opportunities_per_market(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` best flagship opportunities for each market code."""
    return pricing.top_per_market(opportunities(spark, tables_dir), k)


def margin_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship margins per market code in one-point buckets."""
    return pricing.margin_distribution(opportunities(spark, tables_dir))


def approx_margin_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile margins per market code."""
    return pricing.margin_quantiles(opportunities(spark, tables_dir))


# --- price history -------------------------------------------------------------------------

def odds_movement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per offer: crawls, first and last prices and the number of price changes."""
    return history.odds_movement(quotes(spark, tables_dir))


def steam_moves(spark: SparkSession, tables_dir: str, drop: float = 0.10) -> DataFrame:
    """Price drops of at least ``drop`` between consecutive crawls of an offer."""
    return history.steam_moves(quotes(spark, tables_dir), drop)


def odds_history_scd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity intervals of each offer's prices, rebuilt from every crawl."""
    return history.odds_versions(quotes(spark, tables_dir))


def kickoff_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fixtures whose announced kick-off text changed between crawls."""
    return history.kickoff_changes(offers(spark, tables_dir))


# --- groups and markets ------------------------------------------------------------------

def discarded_group_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mapped markets the flagship pairing drops, with the reason."""
    return reports.discarded_group_report(quotes(spark, tables_dir))


def criteria_pairing_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per market code: quotes, groups, kept pairs, pairing rate, positive pairs."""
    q = mapped_only(quotes(spark, tables_dir)).withColumn("url", F.lit(None).cast("string"))
    return reports.criteria_pairing_rate(group_quotes(q))


def unmapped_label_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Market labels no alias maps, with volume and the likely intended alias."""
    return reports.unmapped_label_report(quotes(spark, tables_dir), T.market_aliases(spark, tables_dir))


def alias_table_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alias entries that lose or corrupt matches, with their issues."""
    return reports.alias_table_audit(T.market_aliases(spark, tables_dir))


def shared_market_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Market codes with each bookmaker's labels; pairable when both have one."""
    return reports.shared_market_codes(T.market_aliases(spark, tables_dir))


def line_ladder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct numeric lines per bookmaker, fixture and market code."""
    return reports.line_ladder(quotes(spark, tables_dir))


def three_way_partial_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """book_b offers with more than two outcomes that passed the two-price rule."""
    return reports.three_way_partial_offers(quotes_b(spark, tables_dir))


# --- offers and fixtures ---------------------------------------------------------------------

def offer_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per bookmaker breaking each data rule; failing rows go to a quarantine table."""
    issues = reports.offer_issues(quotes_a(spark, tables_dir), quotes_b(spark, tables_dir))
    path = os.path.join(fresh_run_dir(spark, "offer_validation_report"), "quarantine")
    issues.where(F.size("issues") > 0).write.mode("append").parquet(path)
    stored = spark.read.schema(issues.schema).parquet(path)
    return reports.offer_validation_counts(stored)


def late_arrival_report(spark: SparkSession, tables_dir: str, limit_seconds: int = 3600) -> DataFrame:
    """How late raw offer files land after capture, per bookmaker and day."""
    return reports.late_arrival_report(offers(spark, tables_dir), limit_seconds)


def recrawl_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replayed rows and re-crawled offers per bookmaker."""
    return reports.recrawl_report(offers(spark, tables_dir))


def fixture_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current record per fixture and bookmaker, with first and last sighting."""
    return reports.fixture_catalog(offers(spark, tables_dir))


def event_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bookmaker's event link for every fixture seen."""
    return reports.event_links(offers(spark, tables_dir), T.bookmakers(spark, tables_dir))


def market_depth_per_fixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Markets, mapped markets, market codes, crawls and rows per fixture."""
    return reports.market_depth_per_fixture(quotes(spark, tables_dir))


def fixture_coverage_by_competition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fixtures, offers and mapped share per competition and bookmaker."""
    return reports.fixture_coverage_by_competition(quotes(spark, tables_dir))


def cross_book_fixture_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Team pairings quoted by both bookmakers or by one only."""
    return reports.cross_book_fixture_overlap(offers(spark, tables_dir))

# --- estimates, team resolution, persistence ----------------------------------------------

def approx_fixtures_per_competition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct fixtures per bookmaker and competition, estimated in one pass."""
    return approx.fixtures_per_group(offers(spark, tables_dir), ["source", "competition"])


def approx_busiest_teams(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Teams in at least ``share`` of their bookmaker's appearances."""
    return approx.busiest_teams(offers(spark, tables_dir), share)


def team_name_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each bookmaker spelling of a team with its resolved cluster."""
    return teams.team_clusters(offers(spark, tables_dir))


def clustered_team_pairing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship pairing keyed by resolved team clusters instead of exact names."""
    clusters = teams.team_clusters(offers(spark, tables_dir))
    q = teams.with_team_clusters(quotes(spark, tables_dir), clusters)
    return find_opportunities(q, T.bookmakers(spark, tables_dir),
                              key=["team1", "team2", "line", "criteria"])


def opportunity_persistence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every spell of positive margin per paired market: when it opened, closed, how long."""
    return persistence.positive_spells(quotes(spark, tables_dir))


# --- snapshot history ---------------------------------------------------------------------------

def landed_cutoffs(spark: SparkSession, tables_dir: str, runs: int = 3) -> list[dt.datetime]:
    """``runs`` run times splitting the offers' arrival span evenly; the last is the latest arrival."""
    spans = [t.agg(F.min(F.unix_micros("landed_at")).alias("lo"),
                   F.max(F.unix_micros("landed_at")).alias("hi")).first()
             for t in (T.book_a_offers(spark, tables_dir), T.book_b_offers(spark, tables_dir))]
    lo, hi = min(s["lo"] for s in spans), max(s["hi"] for s in spans)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return [epoch + dt.timedelta(microseconds=lo + (hi - lo) * k // runs) for k in range(1, runs + 1)]


def archive_snapshot(spark: SparkSession, tables_dir: str, history_path: str,
                     run_at: dt.datetime) -> None:
    """Append the snapshot of every offer landed by ``run_at``; replaces only that run's rows."""
    landed = F.col("landed_at") <= _ts(run_at)
    q = all_quotes(T.book_a_offers(spark, tables_dir).where(landed),
                   T.book_b_offers(spark, tables_dir).where(landed),
                   T.market_aliases(spark, tables_dir))
    snapshot = (find_opportunities(q, T.bookmakers(spark, tables_dir), ranked=False)
                .withColumn("run_at", _ts(run_at)))
    run_id = int(run_at.timestamp() * 1_000_000)
    # The run's own folder is replaced, so a rerun without opportunities leaves none behind.
    snapshot.write.mode("overwrite").parquet(os.path.join(history_path, f"run_id={run_id}"))


def archive_opportunity_snapshots(spark: SparkSession, tables_dir: str,
                                  run_times: list[dt.datetime] | None = None) -> DataFrame:
    """Every run's ranked snapshot kept as history, partitioned by run."""
    history = os.path.join(fresh_run_dir(spark, "archive_opportunity_snapshots"), "history")
    for run_at in run_times or landed_cutoffs(spark, tables_dir):
        archive_snapshot(spark, tables_dir, history, run_at)
    stored = spark.read.schema(f"{OPPORTUNITY_DDL}, run_at TIMESTAMP, run_id BIGINT").parquet(history)
    return stored.select("run_at", *OPPORTUNITY_COLUMNS).orderBy("run_at", *rank_order())


def positive_margin_alerts(spark: SparkSession, tables_dir: str, threshold: float = 0.0) -> DataFrame:
    """The first arrival instant at which each market's flagship margin exceeds ``threshold``.

    Alerts are written to an alert table keyed by market; rerunning over the same
    arrivals reproduces the same alerts, so each is emitted once.
    """
    path = os.path.join(fresh_run_dir(spark, "positive_margin_alerts"), "alerts")
    alerts.first_alerts(quotes(spark, tables_dir), threshold).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
