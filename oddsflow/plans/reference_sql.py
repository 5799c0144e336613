"""Reference SQL (DuckDB dialect) stating what the named queries return.

Each constant is a brute-force statement of one query over the stored tables,
registered as views under their table names.  The test suite runs these on
DuckDB and compares them with the Spark plans row by row; they are tests, not an
execution path.  Shared building blocks come first.
"""

from __future__ import annotations

# Alias lookup: one code per (source, label); repeated rows collapse.
ALIASES_CTE = """
aliases AS (
  SELECT source, label, min(criteria) AS criteria FROM market_aliases GROUP BY source, label
)"""

# book_a offers in the shared vocabulary.
QUOTES_A_CTE = """
qa_raw AS (
  SELECT 'book_a' AS source, CAST(matchId AS VARCHAR) AS matchId, CAST(betId AS VARCHAR) AS betId,
         participant1, participant2, sport, competition, startDate, captured_at, landed_at,
         replace(replace(rawData.name.value, participant1, 'Team 1'), participant2, 'Team 2') AS label,
         '[' || array_to_string(list_transform(rawData.options, lambda o: coalesce(
             replace(replace(replace(o.name.value, 'Over ', ''), 'Under ', ''), ',', '.'), 'null')),
           ', ') || ']' AS line,
         list_transform(rawData.options, lambda o: o.price.odds) AS odds,
         CAST(NULL AS VARCHAR) AS betType, CAST(NULL AS INTEGER) AS hash
  FROM book_a_offers
),
qa AS (
  SELECT q.*, a.criteria FROM qa_raw q LEFT JOIN aliases a ON a.source = 'book_a' AND a.label = q.label
)"""

# book_b offers in the shared vocabulary (hash left null: DuckDB has no Murmur3).
QUOTES_B_CTE = """
qb_raw AS (
  SELECT 'book_b' AS source, CAST(matchId AS VARCHAR) AS matchId, CAST(betId AS VARCHAR) AS betId,
         participant1, participant2, sport, competition, startDate, captured_at, landed_at,
         concat_ws(' ', replace(replace(rawData.criterion.englishLabel, participant1, 'Team 1'),
                                participant2, 'Team 2'),
                   rawData.betOfferType.englishName) AS label,
         list_transform(list_filter(list_transform(rawData.outcomes, lambda o: o.odds),
                                    lambda x: x IS NOT NULL AND x <> 0), lambda x: x / 1000) AS odds,
         list_transform(list_filter(list_transform(rawData.outcomes, lambda o: o.line),
                                    lambda x: x IS NOT NULL AND x <> 0), lambda x: x / 1000) AS lines,
         list_transform(rawData.outcomes, lambda o: o.englishLabel) AS labels,
         rawData.betOfferType.englishName AS betType
  FROM book_b_offers
),
qb AS (
  SELECT q.source, q.matchId, q.betId, q.participant1, q.participant2, q.sport, q.competition,
         q.startDate, q.captured_at, q.landed_at, q.label,
         CASE WHEN len(q.lines) > 1
              THEN '[' || array_to_string(list_transform(q.lines, lambda x: CAST(x AS VARCHAR)), ', ') || ']'
              ELSE '[' || array_to_string(list_transform(q.labels, lambda x: coalesce(x, 'null')), ', ') || ']'
         END AS line,
         q.odds, q.betType, CAST(NULL AS INTEGER) AS hash, a.criteria
  FROM qb_raw q LEFT JOIN aliases a ON a.source = 'book_b' AND a.label = q.label
)"""

QUOTES_CTE = ALIASES_CTE + "," + QUOTES_A_CTE + "," + QUOTES_B_CTE + """,
quotes AS (
  SELECT source, matchId, betId, participant1, participant2, sport, competition, criteria, line,
         odds, label, startDate, captured_at, landed_at FROM qa
  UNION ALL
  SELECT source, matchId, betId, participant1, participant2, sport, competition, criteria, line,
         odds, label, startDate, captured_at, landed_at FROM qb
)"""

LINKS_CTE = """
links AS (SELECT source, min(link_prefix) AS link_prefix FROM bookmakers GROUP BY source)"""


def _margin(a: str, b: str) -> str:
    """The flagship margin of odds lists ``a`` then ``b``."""
    bad = ("({x} IS NULL OR len({x}) = 0 OR len(list_filter({x}, lambda v: v IS NULL OR v <= 0)) > 0)")
    hi = f"CASE WHEN list_max({a}) > list_max({b}) THEN list_max({a}) ELSE list_max({b}) END"
    lo = f"CASE WHEN list_max({a}) > list_max({b}) THEN list_min({b}) ELSE list_min({a}) END"
    return (f"CASE WHEN {bad.format(x=a)} OR {bad.format(x=b)} THEN NULL "
            f"ELSE 100.0 - 100.0 * (1.0 / ({hi}) + 1.0 / ({lo})) END")


def pairing_sql(source_cte: str, key: list[str]) -> str:
    """Brute-force flagship pairing of the rows of ``pool`` (a CTE) grouped by ``key``."""
    k = ", ".join(key)
    return f"""
pool_linked AS (
  SELECT p.*, l.link_prefix || p.matchId AS url
  FROM ({source_cte}) p LEFT JOIN links l ON l.source = p.source
  WHERE p.criteria IS NOT NULL
),
grouped AS (
  SELECT {k}, count(*) AS n,
         list(struct_pack(source := source, matchId := matchId, odds := odds, url := url)
              ORDER BY source, matchId, odds, url) AS qs
  FROM pool_linked GROUP BY {k}
),
pairs AS (
  SELECT {k}, [qs[1].odds, qs[2].odds] AS grouped_odds, [qs[1].source, qs[2].source] AS sources,
         [qs[1].matchId, qs[2].matchId] AS matchIds, [qs[1].url, qs[2].url] AS urls,
         {_margin('qs[1].odds', 'qs[2].odds')} AS arbitrage, 'Football' AS sport
  FROM grouped WHERE n = 2 AND qs[1].source <> qs[2].source
)"""


MATCH_KEY = ["participant1", "participant2", "line", "criteria"]

MERGE_AND_RANK_SQL = ("WITH " + QUOTES_CTE + "," + LINKS_CTE + ","
                      + pairing_sql("SELECT * FROM quotes", MATCH_KEY) + """
SELECT participant1, participant2, line, criteria, grouped_odds, sources, matchIds, urls,
       arbitrage, sport FROM pairs""")

NORMALISE_BOOK_A_SQL = "WITH " + ALIASES_CTE + "," + QUOTES_A_CTE + """
SELECT source, matchId, betId, participant1, participant2, sport, competition, criteria, line, odds
FROM qa"""

# The hash column is checked separately against Spark's Murmur3 golden value.
NORMALISE_BOOK_B_SQL = "WITH " + ALIASES_CTE + "," + QUOTES_B_CTE + """
SELECT source, matchId, betId, participant1, participant2, sport, competition, criteria, line, odds,
       betType
FROM qb"""

LATEST_CTE = """
latest AS (
  SELECT source, matchId, betId,
         arg_max(struct_pack(participant1 := participant1, participant2 := participant2,
                             criteria := criteria, line := line, odds := odds,
                             startDate := startDate), captured_at) AS q,
         max(captured_at) AS captured_at
  FROM (SELECT DISTINCT source, matchId, betId, participant1, participant2, criteria, line, odds,
                        startDate, captured_at FROM quotes)
  GROUP BY source, matchId, betId
),
latest_flat AS (
  SELECT source, matchId, betId, q.participant1 AS participant1, q.participant2 AS participant2,
         q.criteria AS criteria, q.line AS line, q.odds AS odds, q.startDate AS startDate, captured_at
  FROM latest
)"""

LATEST_QUOTE_PER_OFFER_SQL = "WITH " + QUOTES_CTE + "," + LATEST_CTE + """
SELECT source, matchId, betId, participant1, participant2, criteria, line, odds, captured_at
FROM latest_flat"""

OPPORTUNITIES_FROM_LATEST_QUOTES_SQL = ("WITH " + QUOTES_CTE + "," + LATEST_CTE + "," + LINKS_CTE
                                        + "," + pairing_sql("SELECT * FROM latest_flat", MATCH_KEY) + """
SELECT participant1, participant2, line, criteria, grouped_odds, sources, matchIds, urls,
       arbitrage, sport FROM pairs""")

ALIAS_TABLE_AUDIT_SQL = """
WITH rows AS (SELECT source, label, criteria, count(*) AS copies FROM market_aliases
              GROUP BY source, label, criteria),
flags AS (
  SELECT *, count(*) OVER (PARTITION BY source, label) AS codes,
            count(*) OVER (PARTITION BY source, criteria) AS labels FROM rows
),
issued AS (
  SELECT source, label, criteria,
         list_filter([CASE WHEN codes > 1 THEN 'conflict' END,
                      CASE WHEN copies > 1 THEN 'repeated' END,
                      CASE WHEN labels > 1 THEN 'shared_code' END,
                      CASE WHEN regexp_matches(label, '^\\s|\\s$|  ') THEN 'whitespace' END],
                     lambda x: x IS NOT NULL) AS issues
  FROM flags
)
SELECT source, label, criteria, issues FROM issued WHERE len(issues) > 0"""

SHARED_MARKET_CODES_SQL = """
SELECT criteria,
       coalesce(list_sort(list(DISTINCT label) FILTER (WHERE source = 'book_a')), []) AS book_a_labels,
       coalesce(list_sort(list(DISTINCT label) FILTER (WHERE source = 'book_b')), []) AS book_b_labels,
       count(*) FILTER (WHERE source = 'book_a') > 0 AND count(*) FILTER (WHERE source = 'book_b') > 0
         AS pairable
FROM market_aliases GROUP BY criteria"""

OFFERS_CTE = """
offers AS (
  SELECT 'book_a' AS source, CAST(matchId AS VARCHAR) AS matchId, matchName, participant1,
         participant2, startDate, sport, competition, region, betId, captured_at, landed_at
  FROM book_a_offers
  UNION ALL
  SELECT 'book_b', CAST(matchId AS VARCHAR), matchName, participant1, participant2, startDate,
         sport, competition, region, betId, captured_at, landed_at
  FROM book_b_offers
)"""

RECRAWL_REPORT_SQL = "WITH " + OFFERS_CTE + """,
per_offer AS (SELECT source, matchId, betId, count(*) AS rows, count(DISTINCT captured_at) AS crawls
              FROM offers GROUP BY ALL)
SELECT source, sum(rows)::BIGINT AS rows, sum(crawls)::BIGINT AS distinct_rows,
       (sum(rows) - sum(crawls))::BIGINT AS repeated_rows, count(*) AS offers,
       count(*) FILTER (WHERE crawls > 1) AS recrawled_offers, max(crawls)::BIGINT AS max_crawls
FROM per_offer GROUP BY source"""

LATE_ARRIVAL_REPORT_SQL = "WITH " + OFFERS_CTE + """
SELECT source, CAST(timezone('UTC', captured_at) AS DATE) AS day, count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(landed_at) - epoch_us(captured_at) > 3600000000) AS late_rows,
       max(floor((epoch_us(landed_at) - epoch_us(captured_at)) / 1000000))::BIGINT AS max_delay_seconds
FROM offers GROUP BY ALL"""

EVENT_LINKS_SQL = "WITH " + OFFERS_CTE + "," + LINKS_CTE + """
SELECT DISTINCT o.source, o.matchId, l.link_prefix || o.matchId AS url
FROM offers o LEFT JOIN links l ON l.source = o.source"""

CROSS_BOOK_FIXTURE_OVERLAP_SQL = "WITH " + OFFERS_CTE + """
SELECT participant1, participant2,
       coalesce(list_sort(list(DISTINCT matchId) FILTER (WHERE source = 'book_a')), []) AS a_match_ids,
       coalesce(list_sort(list(DISTINCT matchId) FILTER (WHERE source = 'book_b')), []) AS b_match_ids,
       count(*) FILTER (WHERE source = 'book_a') > 0 AND count(*) FILTER (WHERE source = 'book_b') > 0
         AS in_both
FROM offers WHERE participant1 IS NOT NULL AND participant2 IS NOT NULL
GROUP BY participant1, participant2"""

DISCARDED_GROUP_REPORT_SQL = "WITH " + QUOTES_CTE + """,
g AS (SELECT participant1, participant2, line, criteria, count(*) AS quotes,
             list_sort(list(DISTINCT source)) AS sources
      FROM quotes WHERE criteria IS NOT NULL GROUP BY ALL)
SELECT participant1, participant2, line, criteria,
       CASE WHEN quotes = 1 THEN 'single_quote' WHEN quotes = 2 AND len(sources) = 1 THEN 'same_source'
            ELSE 'too_many' END AS reason, quotes, sources
FROM g WHERE NOT (quotes = 2 AND len(sources) = 2)"""

FIXTURE_COVERAGE_BY_COMPETITION_SQL = "WITH " + QUOTES_CTE + """
SELECT source, competition, count(DISTINCT matchId) AS fixtures, count(*) AS offers,
       count(*) FILTER (WHERE criteria IS NOT NULL) / count(*) AS mapped_share
FROM quotes GROUP BY source, competition"""

MARKET_DEPTH_PER_FIXTURE_SQL = "WITH " + QUOTES_CTE + """
SELECT source, matchId, count(DISTINCT betId) AS markets,
       count(DISTINCT betId) FILTER (WHERE criteria IS NOT NULL) AS mapped_markets,
       count(DISTINCT criteria) AS criteria_count, count(DISTINCT captured_at) AS crawls,
       count(*) AS rows
FROM quotes GROUP BY source, matchId"""

MARGIN_DISTRIBUTION_SQL = ("WITH " + QUOTES_CTE + "," + LINKS_CTE + ","
                           + pairing_sql("SELECT * FROM quotes", MATCH_KEY) + """
SELECT criteria, CAST(floor(arbitrage) AS BIGINT) AS bucket, count(*) AS opportunities,
       count(*) FILTER (WHERE arbitrage > 0) AS positive
FROM pairs GROUP BY ALL""")

CRITERIA_PAIRING_RATE_SQL = "WITH " + QUOTES_CTE + "," + LINKS_CTE + "," + pairing_sql(
    "SELECT * FROM quotes", MATCH_KEY) + """,
per_code AS (SELECT criteria, sum(n)::BIGINT AS quotes, count(*) AS groups FROM grouped GROUP BY criteria),
kept AS (SELECT criteria, count(*) AS kept, count(*) FILTER (WHERE arbitrage > 0) AS positive
         FROM pairs GROUP BY criteria)
SELECT p.criteria, p.quotes, p.groups, coalesce(k.kept, 0) AS kept,
       coalesce(k.kept, 0) / p.groups AS pairing_rate, coalesce(k.positive, 0) AS positive
FROM per_code p LEFT JOIN kept k ON k.criteria IS NOT DISTINCT FROM p.criteria"""

# Latest quotes restricted to two positive prices, one row per outcome position.
TWO_WAY_OUTCOMES_CTE = """
two_way AS (
  SELECT * FROM latest_flat
  WHERE criteria IS NOT NULL AND len(odds) = 2
    AND len(list_filter(odds, lambda v: v IS NULL OR v <= 0)) = 0
),
outcomes AS (
  SELECT participant1, participant2, criteria, line, source, 1 AS outcome, odds[1] AS price FROM two_way
  UNION ALL
  SELECT participant1, participant2, criteria, line, source, 2, odds[2] FROM two_way
),
best AS (
  SELECT participant1, participant2, criteria, line, outcome,
         max(price) AS best_price,
         arg_min(source, struct_pack(p := -price, s := source)) AS best_source,
         count(DISTINCT source) AS books, count(*) AS quotes
  FROM outcomes GROUP BY ALL
)"""

BEST_PRICE_PER_OUTCOME_SQL = "WITH " + QUOTES_CTE + "," + LATEST_CTE + "," + TWO_WAY_OUTCOMES_CTE + """
SELECT participant1, participant2, criteria, line, outcome, best_price, best_source, books, quotes
FROM best"""

ALIGNED_CTE = """
aligned AS (
  SELECT participant1, participant2, criteria, line,
         max(best_price) FILTER (WHERE outcome = 1) AS price1,
         max(best_source) FILTER (WHERE outcome = 1) AS source1,
         max(best_price) FILTER (WHERE outcome = 2) AS price2,
         max(best_source) FILTER (WHERE outcome = 2) AS source2,
         max(books) AS books
  FROM best GROUP BY ALL
),
aligned_scored AS (
  SELECT participant1, participant2, criteria, line, price1, source1, price2, source2,
         1.0 / price1 + 1.0 / price2 AS implied,
         100.0 * (1.0 - (1.0 / price1 + 1.0 / price2)) AS margin,
         100.0 * (1.0 / (1.0 / price1 + 1.0 / price2) - 1.0) AS roi
  FROM aligned WHERE books >= 2
)"""

ALIGNED_ARBITRAGE_SQL = ("WITH " + QUOTES_CTE + "," + LATEST_CTE + "," + TWO_WAY_OUTCOMES_CTE + ","
                         + ALIGNED_CTE + """
SELECT * FROM aligned_scored""")

ARBITRAGE_STAKES_SQL = ("WITH " + QUOTES_CTE + "," + LATEST_CTE + "," + TWO_WAY_OUTCOMES_CTE + ","
                        + ALIGNED_CTE + """
SELECT participant1, participant2, criteria, line,
       source1, 100.0 * (1.0 / price1) / implied AS stake1,
       source2, 100.0 * (1.0 / price2) / implied AS stake2,
       100.0 / implied AS payout, 100.0 / implied - 100.0 AS profit
FROM aligned_scored WHERE implied < 1""")

BEST_PRICE_SHARE_SQL = "WITH " + QUOTES_CTE + "," + LATEST_CTE + "," + TWO_WAY_OUTCOMES_CTE + """,
quoting AS (SELECT DISTINCT participant1, participant2, criteria, line, outcome, source FROM outcomes)
SELECT q.criteria, q.source, count(*) AS contested,
       count(*) FILTER (WHERE q.source = b.best_source) AS wins,
       count(*) FILTER (WHERE q.source = b.best_source) / count(*) AS share
FROM quoting q JOIN best b
  ON q.participant1 IS NOT DISTINCT FROM b.participant1 AND q.participant2 IS NOT DISTINCT FROM b.participant2
 AND q.criteria = b.criteria AND q.line IS NOT DISTINCT FROM b.line AND q.outcome = b.outcome
WHERE b.books >= 2
GROUP BY q.criteria, q.source"""

BOOKMAKER_OVERROUND_SQL = "WITH " + QUOTES_CTE + "," + LATEST_CTE + """,
q AS (SELECT source, criteria, 1.0 / odds[1] + 1.0 / odds[2] - 1.0 AS o FROM latest_flat
      WHERE len(odds) = 2 AND len(list_filter(odds, lambda v: v IS NULL OR v <= 0)) = 0)
SELECT source, criteria, count(*) AS quotes, avg(o) AS avg_overround, min(o) AS min_overround,
       max(o) AS max_overround
FROM q GROUP BY source, criteria"""

OVERROUND_DAILY_SQL = "WITH " + QUOTES_CTE + """,
crawls AS (SELECT DISTINCT source, matchId, betId, captured_at, odds FROM quotes),
q AS (SELECT source, CAST(timezone('UTC', captured_at) AS DATE) AS day,
             1.0 / odds[1] + 1.0 / odds[2] - 1.0 AS o FROM crawls
      WHERE len(odds) = 2 AND len(list_filter(odds, lambda v: v IS NULL OR v <= 0)) = 0)
SELECT source, day, count(*) AS quotes, avg(o) AS avg_overround FROM q GROUP BY source, day"""

PAIRS_CTE = QUOTES_CTE + "," + LINKS_CTE + "," + pairing_sql("SELECT * FROM quotes", MATCH_KEY)

TWO_WAY_PAIRS = """
two_way_pairs AS (
  SELECT *, grouped_odds[1] AS a, grouped_odds[2] AS b FROM pairs
  WHERE len(grouped_odds[1]) = 2 AND len(grouped_odds[2]) = 2
    AND len(list_filter(grouped_odds[1], lambda v: v IS NULL OR v <= 0)) = 0
    AND len(list_filter(grouped_odds[2], lambda v: v IS NULL OR v <= 0)) = 0
)"""

PRICE_GAP_BY_MARKET_SQL = "WITH " + PAIRS_CTE + "," + TWO_WAY_PAIRS + """
SELECT criteria, count(*) AS pairs,
       avg((abs(1.0 / a[1] - 1.0 / b[1]) + abs(1.0 / a[2] - 1.0 / b[2])) / 2.0) AS avg_gap,
       max((abs(1.0 / a[1] - 1.0 / b[1]) + abs(1.0 / a[2] - 1.0 / b[2])) / 2.0) AS max_gap
FROM two_way_pairs GROUP BY criteria"""

FAVOURITE_DISAGREEMENT_SQL = "WITH " + PAIRS_CTE + "," + TWO_WAY_PAIRS + """,
fav AS (
  SELECT *, CASE WHEN a[1] < a[2] THEN 1 WHEN a[2] < a[1] THEN 2 END AS fav_first,
            CASE WHEN b[1] < b[2] THEN 1 WHEN b[2] < b[1] THEN 2 END AS fav_second
  FROM two_way_pairs
)
SELECT participant1, participant2, line, criteria, fav_first, fav_second, arbitrage,
       100.0 * (1.0 - (1.0 / greatest(a[1], b[1]) + 1.0 / greatest(a[2], b[2]))) AS aligned_margin
FROM fav WHERE fav_first IS NOT NULL AND fav_second IS NOT NULL AND fav_first <> fav_second"""

TOP_OPPORTUNITIES_PER_MARKET_SQL = "WITH " + PAIRS_CTE + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY criteria ORDER BY arbitrage DESC,
             participant1 ASC NULLS FIRST, participant2 ASC NULLS FIRST, line ASC NULLS FIRST) AS rank
  FROM pairs WHERE arbitrage IS NOT NULL
)
SELECT criteria, CAST(rank AS INTEGER) AS rank, participant1, participant2, line, sources, matchIds,
       grouped_odds, arbitrage
FROM ranked WHERE rank <= 3"""

CRAWLS_CTE = """
crawls AS (
  SELECT source, matchId, betId, captured_at, min(odds) AS odds
  FROM quotes GROUP BY source, matchId, betId, captured_at
),
seq AS (
  SELECT *, lag(odds) OVER w AS prev_odds, row_number() OVER w AS rn
  FROM crawls WINDOW w AS (PARTITION BY source, matchId, betId ORDER BY captured_at)
)"""

ODDS_MOVEMENT_SQL = "WITH " + QUOTES_CTE + "," + CRAWLS_CTE + """
SELECT source, matchId, betId, count(*) AS crawls, min(captured_at) AS first_captured,
       max(captured_at) AS last_captured, arg_min(odds, captured_at) AS first_odds,
       arg_max(odds, captured_at) AS last_odds,
       count(*) FILTER (WHERE rn > 1 AND odds IS DISTINCT FROM prev_odds) AS changes
FROM seq GROUP BY source, matchId, betId"""

STEAM_MOVES_SQL = "WITH " + QUOTES_CTE + "," + CRAWLS_CTE + """,
pos AS (
  SELECT source, matchId, betId, captured_at, 1 AS outcome, prev_odds[1] AS prev_price, odds[1] AS price FROM seq
  UNION ALL
  SELECT source, matchId, betId, captured_at, 2, prev_odds[2], odds[2] FROM seq
)
SELECT source, matchId, betId, captured_at, outcome, prev_price, price, price / prev_price - 1.0 AS change
FROM pos WHERE prev_price > 0 AND price > 0 AND price / prev_price - 1.0 <= -0.1"""

ODDS_HISTORY_SCD_SQL = "WITH " + QUOTES_CTE + "," + CRAWLS_CTE + """,
marked AS (
  SELECT *, sum(CASE WHEN rn = 1 OR odds IS DISTINCT FROM prev_odds THEN 1 ELSE 0 END)
              OVER (PARTITION BY source, matchId, betId ORDER BY captured_at
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS version
  FROM seq
),
versions AS (
  SELECT source, matchId, betId, version, min(captured_at) AS valid_from, count(*) AS crawls,
         arg_min(odds, captured_at) AS odds
  FROM marked GROUP BY ALL
)
SELECT source, matchId, betId, valid_from,
       lead(valid_from) OVER (PARTITION BY source, matchId, betId ORDER BY version) AS valid_to,
       odds, crawls
FROM versions"""

KICKOFF_CHANGES_SQL = "WITH " + OFFERS_CTE + """,
per_value AS (
  SELECT source, matchId, startDate, min(captured_at) AS first_cap, max(captured_at) AS last_cap
  FROM offers WHERE startDate IS NOT NULL GROUP BY ALL
),
per_fixture AS (
  SELECT source, matchId, count(*) AS n,
         list(startDate ORDER BY first_cap, startDate) AS start_dates,
         arg_min(startDate, struct_pack(c := first_cap, s := startDate)) AS first_start,
         max(last_cap) AS max_last
  FROM per_value GROUP BY source, matchId
)
SELECT f.source, f.matchId, f.start_dates, f.first_start,
       (SELECT min(v.startDate) FROM per_value v
         WHERE v.source = f.source AND v.matchId = f.matchId AND v.last_cap = f.max_last) AS last_start
FROM per_fixture f WHERE n > 1"""

UNMAPPED_LABEL_REPORT_SQL = "WITH " + QUOTES_CTE + """,
near AS (
  SELECT source, lower(regexp_replace(trim(label), ' +', ' ', 'g')) AS loose, min(label) AS near_alias
  FROM market_aliases GROUP BY ALL
),
unmapped AS (
  SELECT source, label, count(*) AS offers, count(DISTINCT matchId) AS fixtures
  FROM quotes WHERE label IS NOT NULL AND criteria IS NULL GROUP BY source, label
)
SELECT u.source, u.label, u.offers, u.fixtures, n.near_alias
FROM unmapped u LEFT JOIN near n
  ON n.source = u.source AND n.loose = lower(regexp_replace(trim(u.label), ' +', ' ', 'g'))"""

LINE_NUMBER_CTE = """
numbered AS (
  SELECT source, matchId, criteria, betId,
         CAST(string_split(line[2:-2], ', ')[1] AS DOUBLE) AS number
  FROM quotes
  WHERE criteria IS NOT NULL AND line LIKE '[%]'
    AND len(list_filter(string_split(line[2:-2], ', '),
            lambda x: NOT regexp_full_match(x, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))) = 0
)"""

LINE_LADDER_SQL = "WITH " + QUOTES_CTE + "," + LINE_NUMBER_CTE + """
SELECT source, matchId, criteria, list_sort(list(DISTINCT number)) AS lines,
       count(DISTINCT betId) AS offers
FROM numbered GROUP BY source, matchId, criteria"""

FIXTURE_CATALOG_SQL = "WITH " + OFFERS_CTE + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY source, matchId ORDER BY captured_at DESC, betId ASC) AS rn,
         min(captured_at) OVER (PARTITION BY source, matchId) AS first_seen,
         max(captured_at) OVER (PARTITION BY source, matchId) AS last_seen
  FROM offers
),
counts AS (SELECT source, matchId, count(DISTINCT betId) AS offers FROM offers GROUP BY ALL)
SELECT r.source, r.matchId, r.matchName, r.participant1, r.participant2, r.startDate, r.competition,
       r.region, r.first_seen, r.last_seen, c.offers
FROM ranked r JOIN counts c USING (source, matchId) WHERE r.rn = 1"""

# Run i snapshots every quote landed by cut-off i; cut-offs split the landed span in three.
ARCHIVE_OPPORTUNITY_SNAPSHOTS_SQL = ("WITH " + QUOTES_CTE + "," + LINKS_CTE + """,
span AS (
  SELECT min(epoch_us(landed_at)) AS lo, max(epoch_us(landed_at)) AS hi
  FROM (SELECT landed_at FROM book_a_offers UNION ALL SELECT landed_at FROM book_b_offers)
),
cuts AS (SELECT make_timestamp(lo + (hi - lo) * r // 3) AS run_at FROM span, range(1, 4) t(r)),
run_quotes AS (
  SELECT q.*, c.run_at FROM quotes q JOIN cuts c ON timezone('UTC', q.landed_at) <= c.run_at
),""" + pairing_sql("SELECT * FROM run_quotes", ["run_at"] + MATCH_KEY) + """
SELECT run_at, participant1, participant2, line, criteria, grouped_odds, sources, matchIds, urls,
       arbitrage, sport FROM pairs""")

# Stored responses, each distinct response once, with "is it a JSON object".
DOCS_CTE = """
docs AS (
  SELECT DISTINCT payload_id, source, kind, captured_at, body,
         CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS ok
  FROM api_payloads
)"""

QUARANTINE_CTE = DOCS_CTE + """,
quarantine AS (
  SELECT payload_id, source, kind, captured_at, body,
    CASE
      WHEN NOT ok THEN 'unparsable'
      WHEN kind = 'listing' AND source = 'book_a' AND json_extract(body, '$.fixtures') IS NULL THEN 'no_ids'
      WHEN kind = 'listing' AND source = 'book_b' AND json_extract(body, '$.events') IS NULL THEN 'no_ids'
      WHEN kind = 'detail' AND source = 'book_a'
           AND json_extract_string(body, '$.fixture.id') IS NULL THEN 'missing_id'
      WHEN kind = 'detail' AND source = 'book_b'
           AND json_extract_string(body, '$.events[0].id') IS NULL THEN 'missing_id'
      WHEN kind = 'detail' AND source = 'book_a'
           AND (coalesce(json_array_length(body, '$.fixture.participants'), 0) < 2
                OR json_extract_string(body, '$.fixture.participants[0].name.value') IS NULL
                OR json_extract_string(body, '$.fixture.participants[1].name.value') IS NULL)
           THEN 'missing_team'
      WHEN kind = 'detail' AND source = 'book_b'
           AND (json_extract_string(body, '$.events[0].homeName') IS NULL
                OR json_extract_string(body, '$.events[0].awayName') IS NULL) THEN 'missing_team'
    END AS reason
  FROM docs WHERE source IN ('book_a', 'book_b')
)"""

PAYLOAD_QUARANTINE_SQL = "WITH " + QUARANTINE_CTE + """
SELECT payload_id, source, kind, captured_at, reason FROM quarantine WHERE reason IS NOT NULL"""

LISTING_IDS_CTE = """
listing_items AS (
  SELECT payload_id, source,
         CASE WHEN source = 'book_a' THEN json_extract(body, '$.fixtures[*]')
              ELSE json_extract(body, '$.events[*]') END AS items
  FROM docs WHERE ok AND kind = 'listing' AND source IN ('book_a', 'book_b')
),
listing_ids AS (
  SELECT payload_id, source, CAST(generate_subscripts(items, 1) - 1 AS INTEGER) AS pos,
         unnest(items) AS item
  FROM listing_items
),
listed AS (
  SELECT payload_id, source, pos,
         CASE WHEN source = 'book_a' THEN json_extract_string(item, '$.id')
              ELSE json_extract_string(item, '$.event.id') END AS matchId
  FROM listing_ids
)"""

LISTING_FIXTURE_IDS_SQL = "WITH " + DOCS_CTE + "," + LISTING_IDS_CTE + """
SELECT payload_id, source, pos, matchId FROM listed WHERE pos < 1000"""

MARKETS_CTE = """
market_lists AS (
  SELECT payload_id, source, captured_at, body,
         CASE WHEN source = 'book_a' THEN json_extract(body, '$.fixture.optionMarkets[*]')
              ELSE json_extract(body, '$.betOffers[*]') END AS ms
  FROM docs WHERE ok AND kind = 'detail' AND source IN ('book_a', 'book_b')
),
markets AS (
  SELECT payload_id, source, captured_at, body,
         CAST(generate_subscripts(ms, 1) - 1 AS INTEGER) AS pos, unnest(ms) AS m
  FROM market_lists
),
markets_tagged AS (
  SELECT *, json_extract_string(m, '$.id') AS market_id,
         CASE WHEN source = 'book_a' THEN coalesce(json_array_length(m, '$.options') = 2, false)
              ELSE coalesce(len(list_filter(json_extract(m, '$.outcomes[*]'),
                        lambda o: json_extract_string(o, '$.odds') IS NOT NULL)) = 2, false)
         END AS qualifies
  FROM markets
)"""

REPEATED_MARKET_IDS_IN_PAYLOADS_SQL = "WITH " + DOCS_CTE + "," + MARKETS_CTE + """
SELECT payload_id, source, market_id, CAST(count(*) AS INTEGER) AS occurrences,
       list_sort(list(pos)) AS positions,
       CAST(max(pos) FILTER (WHERE qualifies) AS INTEGER) AS kept_position
FROM markets_tagged GROUP BY payload_id, source, market_id HAVING count(*) > 1"""

CRAWL_YIELD_REPORT_SQL = "WITH " + QUARANTINE_CTE + "," + MARKETS_CTE + """,
per_detail AS (
  SELECT payload_id, count(*) AS markets, count(*) FILTER (WHERE qualifies) AS two_way,
         count(DISTINCT coalesce(market_id, '<null>')) FILTER (WHERE qualifies) AS offers
  FROM markets_tagged GROUP BY payload_id
)
SELECT q.payload_id, q.source, q.captured_at, CAST(coalesce(d.markets, 0) AS INTEGER) AS markets,
       CAST(coalesce(d.two_way, 0) AS INTEGER) AS two_way, CAST(coalesce(d.offers, 0) AS INTEGER) AS offers,
       q.reason IS NULL AS valid
FROM quarantine q LEFT JOIN per_detail d USING (payload_id)
WHERE q.kind = 'detail' AND (q.reason IS NULL OR q.reason <> 'unparsable')"""

FIXTURE_RAW_DATA = ('{"id":"BIGINT","name":{"value":"VARCHAR"},'
                    '"options":[{"name":{"value":"VARCHAR"},"price":{"odds":"DOUBLE"}}]}')
EVENT_RAW_DATA = ('{"id":"BIGINT","criterion":{"englishLabel":"VARCHAR"},'
                  '"betOfferType":{"englishName":"VARCHAR"},'
                  '"outcomes":[{"englishLabel":"VARCHAR","odds":"BIGINT","line":"BIGINT"}]}')

KEPT_CTE = """
kept AS (
  SELECT t.* FROM markets_tagged t
  JOIN (SELECT payload_id, market_id, max(pos) AS pos FROM markets_tagged WHERE qualifies
        GROUP BY payload_id, market_id) k
    ON k.payload_id = t.payload_id AND k.pos = t.pos
)"""

PAYLOAD_BASE_CTE = QUARANTINE_CTE + "," + LISTING_IDS_CTE + "," + MARKETS_CTE + "," + KEPT_CTE

CRAWL_A_BODY = """
crawl_a AS (
  SELECT k.payload_id, json_extract_string(k.body, '$.fixture.id') AS matchId,
         json_extract_string(k.body, '$.fixture.name.value') AS matchName,
         json_extract_string(k.body, '$.fixture.participants[0].name.value') AS participant1,
         json_extract_string(k.body, '$.fixture.participants[1].name.value') AS participant2,
         json_extract_string(k.body, '$.fixture.startDate') AS startDate,
         json_extract_string(k.body, '$.fixture.cutOffDate') AS cutOffDate,
         json_extract_string(k.body, '$.fixture.sport.name.value') AS sport,
         json_extract_string(k.body, '$.fixture.stage') AS stage,
         json_extract_string(k.body, '$.fixture.competition.name.value') AS competition,
         json_extract_string(k.body, '$.fixture.region.code') AS region,
         k.market_id AS betId, json_transform(k.m, '""" + FIXTURE_RAW_DATA + """') AS rawData
  FROM kept k JOIN quarantine q ON q.payload_id = k.payload_id AND q.reason IS NULL
  WHERE k.source = 'book_a'
    AND lower(json_extract_string(k.body, '$.fixture.sport.name.value')) = 'football'
    AND json_extract_string(k.body, '$.fixture.id') IN
        (SELECT matchId FROM listed WHERE source = 'book_a' AND pos < 1000 AND matchId IS NOT NULL)
)"""

CRAWL_BOOK_A_SQL = "WITH " + PAYLOAD_BASE_CTE + "," + CRAWL_A_BODY + """
SELECT * FROM crawl_a"""

# The kick-off window starts at the midpoint of the responses' capture span.
CRAWL_B_BODY = """
as_of AS (
  SELECT make_timestamp((min(epoch_us(captured_at)) + max(epoch_us(captured_at))) // 2) AS t
  FROM api_payloads
),
crawl_b AS (
  SELECT k.payload_id, json_extract_string(k.body, '$.events[0].id') AS matchId,
         json_extract_string(k.body, '$.events[0].name') AS matchName,
         json_extract_string(k.body, '$.events[0].homeName') AS participant1,
         json_extract_string(k.body, '$.events[0].awayName') AS participant2,
         json_extract_string(k.body, '$.events[0].start') AS startDate,
         json_extract_string(k.body, '$.events[0].sport') AS sport,
         json_extract_string(k.body, '$.events[0].state') AS stage,
         json_extract_string(k.body, '$.events[0].group') AS competition,
         json_extract_string(k.body, '$.events[0].path[1].englishName') AS region,
         k.market_id AS betId, json_transform(k.m, '""" + EVENT_RAW_DATA + """') AS rawData
  FROM kept k JOIN quarantine q ON q.payload_id = k.payload_id AND q.reason IS NULL, as_of
  WHERE k.source = 'book_b'
    AND lower(json_extract_string(k.body, '$.events[0].sport')) = 'football'
    AND json_extract_string(k.body, '$.events[0].id') IN
        (SELECT matchId FROM listed WHERE source = 'book_b' AND matchId IS NOT NULL)
    AND regexp_full_match(json_extract_string(k.body, '$.events[0].start'),
          '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)')
    AND timezone('UTC', TRY_CAST(json_extract_string(k.body, '$.events[0].start') AS TIMESTAMPTZ))
        >= as_of.t
    AND timezone('UTC', TRY_CAST(json_extract_string(k.body, '$.events[0].start') AS TIMESTAMPTZ))
        < as_of.t + INTERVAL 24 HOUR
)"""

CRAWL_BOOK_B_SQL = "WITH " + PAYLOAD_BASE_CTE + "," + CRAWL_B_BODY + """
SELECT * FROM crawl_b"""

# The whole chain: crawled raw offers, normalised by the same rules, then paired.
END_TO_END_FROM_PAYLOADS_SQL = ("WITH " + PAYLOAD_BASE_CTE + "," + CRAWL_A_BODY + "," + CRAWL_B_BODY + """,
crawl_a_t AS (SELECT *, CAST(NULL AS TIMESTAMPTZ) AS captured_at, CAST(NULL AS TIMESTAMPTZ) AS landed_at
              FROM crawl_a),
crawl_b_t AS (SELECT *, CAST(NULL AS TIMESTAMPTZ) AS captured_at, CAST(NULL AS TIMESTAMPTZ) AS landed_at
              FROM crawl_b),""" + ALIASES_CTE + ","
    + QUOTES_A_CTE.replace("FROM book_a_offers", "FROM crawl_a_t") + ","
    + QUOTES_B_CTE.replace("FROM book_b_offers", "FROM crawl_b_t") + """,
quotes AS (
  SELECT source, matchId, betId, participant1, participant2, criteria, line, odds FROM qa
  UNION ALL
  SELECT source, matchId, betId, participant1, participant2, criteria, line, odds FROM qb
),""" + LINKS_CTE + "," + pairing_sql("SELECT * FROM quotes", MATCH_KEY) + """
SELECT participant1, participant2, line, criteria, grouped_odds, sources, matchIds, urls,
       arbitrage, sport FROM pairs""")

ISO_INSTANT_RE = ("[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?"
                  "(Z|[+-][0-9]{2}(:?[0-9]{2})?)")


def _instant(text: str) -> str:
    """ISO-8601 instant text to a UTC timestamp, null when malformed."""
    return (f"CASE WHEN regexp_full_match({text}, '{ISO_INSTANT_RE}') "
            f"THEN timezone('UTC', TRY_CAST({text} AS TIMESTAMPTZ)) END")


def _canonical_decimal(x: str) -> str:
    integer = f"regexp_extract({x}, '^[+-]?0*([0-9]*)', 1)"
    fraction = f"regexp_extract({x}, '[.]([0-9]*?)0*$', 1)"
    body = (f"(CASE WHEN {integer} = '' THEN '0' ELSE {integer} END || "
            f"CASE WHEN {fraction} = '' THEN '' ELSE '.' || {fraction} END)")
    return f"(CASE WHEN starts_with({x}, '-') AND {body} <> '0' THEN '-' ELSE '' END || {body})"


NUMERIC_LINE_CTE = """
numeric_quotes AS (
  SELECT * REPLACE (
    CASE WHEN line LIKE '[%]' AND len(list_filter(string_split(line[2:-2], ', '),
                lambda x: NOT regexp_full_match(x, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))) = 0
         THEN '[' || array_to_string(list_transform(string_split(line[2:-2], ', '),
                lambda x: """ + _canonical_decimal("x") + """), ', ') || ']'
         ELSE line END AS line)
  FROM quotes
)"""

NUMERIC_LINE_PAIRING_SQL = ("WITH " + QUOTES_CTE + "," + NUMERIC_LINE_CTE + "," + LINKS_CTE + ","
                            + pairing_sql("SELECT * FROM numeric_quotes", MATCH_KEY) + """
SELECT participant1, participant2, line, criteria, grouped_odds, sources, matchIds, urls,
       arbitrage, sport FROM pairs""")

KICKOFF_AWARE_PAIRING_SQL = ("WITH " + QUOTES_CTE + """,
kicked AS (SELECT *, """ + _instant("startDate") + """ AS kickoff FROM quotes),""" + LINKS_CTE + ","
    + pairing_sql("SELECT * FROM kicked WHERE kickoff IS NOT NULL",
                  ["participant1", "participant2", "kickoff", "line", "criteria"]) + """
SELECT participant1, participant2, kickoff, line, criteria, grouped_odds, sources, matchIds, urls,
       arbitrage, sport FROM pairs""")

# Reference time: midpoint of the offers' capture span.
AS_OF_CTE = """
as_of AS (
  SELECT make_timestamp((min(us) + max(us)) // 2) AS t
  FROM (SELECT epoch_us(captured_at) AS us FROM book_a_offers
        UNION ALL SELECT epoch_us(captured_at) FROM book_b_offers)
),
known AS (SELECT q.* FROM quotes q, as_of WHERE timezone('UTC', q.captured_at) <= as_of.t)"""

LATEST_KNOWN_CTE = LATEST_CTE.replace("startDate, captured_at FROM quotes)",
                                      "startDate, captured_at FROM known)")

UPCOMING_FIXTURE_QUOTES_SQL = "WITH " + QUOTES_CTE + "," + AS_OF_CTE + "," + LATEST_KNOWN_CTE + """
SELECT source, matchId, betId, """ + _instant("startDate") + """ AS kickoff, participant1, participant2,
       criteria, line, odds, captured_at
FROM latest_flat, as_of
WHERE """ + _instant("startDate") + """ >= as_of.t
  AND """ + _instant("startDate") + """ < as_of.t + INTERVAL 24 HOUR"""

POINT_IN_TIME_OPPORTUNITIES_SQL = ("WITH " + QUOTES_CTE + "," + AS_OF_CTE + "," + LATEST_KNOWN_CTE + ","
    + LINKS_CTE + "," + pairing_sql(
        "SELECT l.* FROM latest_flat l, as_of WHERE " + _instant("l.startDate") + " >= as_of.t",
        MATCH_KEY) + """
SELECT participant1, participant2, line, criteria, grouped_odds, sources, matchIds, urls,
       arbitrage, sport FROM pairs""")

THREE_WAY_PARTIAL_OFFERS_SQL = "WITH " + ALIASES_CTE + """,
wide AS (
  SELECT concat_ws(' ', replace(replace(rawData.criterion.englishLabel, participant1, 'Team 1'),
                                participant2, 'Team 2'),
                   rawData.betOfferType.englishName) AS label,
         len(rawData.outcomes) AS outcomes,
         len(list_filter(rawData.outcomes, lambda o: o.odds IS NULL OR o.odds = 0)) > 0 AS unpriced
  FROM book_b_offers WHERE len(rawData.outcomes) > 2
)
SELECT a.criteria, w.label, count(*) AS rows, count(*) FILTER (WHERE w.unpriced) AS unpriced_rows,
       list_sort(list(DISTINCT CAST(w.outcomes AS INTEGER))) AS outcome_counts
FROM wide w LEFT JOIN aliases a ON a.source = 'book_b' AND a.label = w.label
GROUP BY a.criteria, w.label"""

OFFER_VALIDATION_REPORT_SQL = "WITH " + ALIASES_CTE + """,
a_rows AS (
  SELECT o.participant1, o.participant2, o.startDate, o.sport, a.criteria, o.rawData
  FROM book_a_offers o
  LEFT JOIN aliases a ON a.source = 'book_a' AND a.label =
      replace(replace(o.rawData.name.value, o.participant1, 'Team 1'), o.participant2, 'Team 2')
),
flags AS (
  SELECT 'book_a' AS source, participant1 IS NULL OR participant2 IS NULL AS null_team,
         """ + _instant("startDate") + """ IS NULL AS bad_start,
         coalesce(lower(sport) <> 'football', true) AS not_football,
         criteria IS NULL AS unmapped,
         coalesce(len(list_filter(rawData.options,
             lambda o: o IS NULL OR o.price IS NULL OR o.price.odds IS NULL)) > 0, false) AS missing_price,
         false AS zero_price,
         coalesce(len(rawData.options) <> 2, true) AS not_two_way
  FROM a_rows
  UNION ALL
  SELECT 'book_b', b.participant1 IS NULL OR b.participant2 IS NULL,
         """ + _instant("b.startDate") + """ IS NULL,
         coalesce(lower(b.sport) <> 'football', true),
         a.criteria IS NULL,
         coalesce(len(list_filter(b.rawData.outcomes, lambda o: o IS NULL OR o.odds IS NULL)) > 0, false),
         coalesce(len(list_filter(b.rawData.outcomes, lambda o: o.odds = 0)) > 0, false),
         coalesce(len(list_filter(b.rawData.outcomes, lambda o: o.odds IS NOT NULL)) <> 2, true)
  FROM book_b_offers b
  LEFT JOIN aliases a ON a.source = 'book_b' AND a.label = concat_ws(' ',
      replace(replace(b.rawData.criterion.englishLabel, b.participant1, 'Team 1'), b.participant2, 'Team 2'),
      b.rawData.betOfferType.englishName)
)
SELECT source, issue, count(*) AS rows FROM (
  SELECT source, 'null_team' AS issue FROM flags WHERE null_team
  UNION ALL SELECT source, 'bad_start' FROM flags WHERE bad_start
  UNION ALL SELECT source, 'not_football' FROM flags WHERE not_football
  UNION ALL SELECT source, 'unmapped' FROM flags WHERE unmapped
  UNION ALL SELECT source, 'missing_price' FROM flags WHERE missing_price
  UNION ALL SELECT source, 'zero_price' FROM flags WHERE zero_price
  UNION ALL SELECT source, 'not_two_way' FROM flags WHERE not_two_way
) GROUP BY source, issue"""

PREVIEW_TOP_OPPORTUNITIES_SQL = ("WITH " + QUOTES_CTE + "," + LINKS_CTE + ","
                                 + pairing_sql("SELECT * FROM quotes", MATCH_KEY) + """,
ranked AS (
  SELECT *, row_number() OVER (ORDER BY arbitrage DESC NULLS LAST, participant1 ASC NULLS FIRST,
         participant2 ASC NULLS FIRST, line ASC NULLS FIRST, criteria ASC NULLS FIRST) AS rank
  FROM pairs
)
SELECT CAST(rank AS INTEGER) AS rank, participant1, participant2, line, criteria, grouped_odds,
       sources, matchIds, urls, arbitrage, sport
FROM ranked WHERE rank <= 200""")

def _json_field(name: str) -> str:
    return f"CASE WHEN {name} IS NOT NULL THEN '\"{name}\":' || CAST(to_json({name}) AS VARCHAR) END"


EXPORT_FIELDS = ["arbitrage", "criteria", "grouped_odds", "line", "matchIds", "participant1",
                 "participant2", "sources", "sport", "urls"]

# Lines of 1,000 ranked rows, each row a JSON object with sorted keys and no null fields.
EXPORT_OPPORTUNITIES_SQL = ("WITH " + QUOTES_CTE + "," + LINKS_CTE + ","
                            + pairing_sql("SELECT * FROM quotes", MATCH_KEY) + """,
ranked AS (
  SELECT *, row_number() OVER (ORDER BY arbitrage DESC NULLS LAST, participant1 ASC NULLS FIRST,
         participant2 ASC NULLS FIRST, line ASC NULLS FIRST, criteria ASC NULLS FIRST) AS rank
  FROM pairs
),
objects AS (
  SELECT rank, '{' || array_to_string(list_filter([""" + ", ".join(_json_field(f) for f in EXPORT_FIELDS) + """],
                                                  lambda x: x IS NOT NULL), ',') || '}' AS obj
  FROM ranked
)
SELECT CAST((rank - 1) // 1000 AS BIGINT) AS bucket, '[' || string_agg(obj, ', ' ORDER BY rank) || ']' AS json
FROM objects GROUP BY 1""")

# Teams with at least 1% of their bookmaker's appearances (counted exactly).
APPROX_BUSIEST_TEAMS_SQL = "WITH " + OFFERS_CTE + """,
appearances AS (
  SELECT source, participant1 AS team FROM offers WHERE participant1 IS NOT NULL
  UNION ALL SELECT source, participant2 FROM offers WHERE participant2 IS NOT NULL
),
per_team AS (SELECT source, team, count(*) AS n FROM appearances GROUP BY ALL),
totals AS (SELECT source, sum(n) AS total FROM per_team GROUP BY source)
SELECT p.source, p.team, CAST(p.n AS DOUBLE) AS appearances_estimate
FROM per_team p JOIN totals t USING (source) WHERE p.n >= 0.01 * t.total"""

REFERENCE_SQL = {
    "latest_quote_per_offer": LATEST_QUOTE_PER_OFFER_SQL,
    "opportunities_from_latest_quotes": OPPORTUNITIES_FROM_LATEST_QUOTES_SQL,
    "alias_table_audit": ALIAS_TABLE_AUDIT_SQL,
    "shared_market_codes": SHARED_MARKET_CODES_SQL,
    "recrawl_report": RECRAWL_REPORT_SQL,
    "late_arrival_report": LATE_ARRIVAL_REPORT_SQL,
    "event_links": EVENT_LINKS_SQL,
    "cross_book_fixture_overlap": CROSS_BOOK_FIXTURE_OVERLAP_SQL,
    "discarded_group_report": DISCARDED_GROUP_REPORT_SQL,
    "fixture_coverage_by_competition": FIXTURE_COVERAGE_BY_COMPETITION_SQL,
    "market_depth_per_fixture": MARKET_DEPTH_PER_FIXTURE_SQL,
    "margin_distribution": MARGIN_DISTRIBUTION_SQL,
    "criteria_pairing_rate": CRITERIA_PAIRING_RATE_SQL,
    "best_price_per_outcome": BEST_PRICE_PER_OUTCOME_SQL,
    "aligned_arbitrage": ALIGNED_ARBITRAGE_SQL,
    "arbitrage_stakes": ARBITRAGE_STAKES_SQL,
    "best_price_share": BEST_PRICE_SHARE_SQL,
    "bookmaker_overround": BOOKMAKER_OVERROUND_SQL,
    "overround_daily": OVERROUND_DAILY_SQL,
    "price_gap_by_market": PRICE_GAP_BY_MARKET_SQL,
    "favourite_disagreement": FAVOURITE_DISAGREEMENT_SQL,
    "top_opportunities_per_market": TOP_OPPORTUNITIES_PER_MARKET_SQL,
    "odds_movement": ODDS_MOVEMENT_SQL,
    "steam_moves": STEAM_MOVES_SQL,
    "odds_history_scd": ODDS_HISTORY_SCD_SQL,
    "kickoff_changes": KICKOFF_CHANGES_SQL,
    "unmapped_label_report": UNMAPPED_LABEL_REPORT_SQL,
    "line_ladder": LINE_LADDER_SQL,
    "fixture_catalog": FIXTURE_CATALOG_SQL,
    "archive_opportunity_snapshots": ARCHIVE_OPPORTUNITY_SNAPSHOTS_SQL,
    "numeric_line_pairing": NUMERIC_LINE_PAIRING_SQL,
    "kickoff_aware_pairing": KICKOFF_AWARE_PAIRING_SQL,
    "upcoming_fixture_quotes": UPCOMING_FIXTURE_QUOTES_SQL,
    "point_in_time_opportunities": POINT_IN_TIME_OPPORTUNITIES_SQL,
    "three_way_partial_offers": THREE_WAY_PARTIAL_OFFERS_SQL,
    "offer_validation_report": OFFER_VALIDATION_REPORT_SQL,
    "approx_busiest_teams": APPROX_BUSIEST_TEAMS_SQL,
}
