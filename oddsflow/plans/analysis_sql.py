"""DuckDB SQL stating what the queries of ``analysis`` and the daily cycle return; the tests compare them row by row."""

from __future__ import annotations

from oddsflow.plans.reference_sql import (
    CRAWL_A_BODY,
    CRAWL_B_BODY,
    LATEST_CTE,
    LINKS_CTE,
    MATCH_KEY,
    OFFERS_CTE,
    PAYLOAD_BASE_CTE,
    QUARANTINE_CTE,
    QUOTES_CTE,
    _instant,
    _margin,
    pairing_sql,
)

CATALOG_CTE = """
entries AS (
  SELECT *, CASE WHEN offer_type IS NULL THEN name ELSE name || ' ' || offer_type END AS label FROM alias_entries
),
catalog AS (
  SELECT source, label, arg_max(criteria, entry_id) AS criteria, count(*) AS entries, list(DISTINCT criteria) AS every
  FROM entries GROUP BY source, label
)"""

BOOKMAKER_ALIAS_CATALOG_SQL = "WITH " + CATALOG_CTE + """
SELECT source, label, criteria, entries, list_sort(list_filter(every, lambda c: c <> criteria)) AS replaced FROM catalog"""

LABELS_MATCHED_BY_PRICE_SQL = "WITH " + QUOTES_CTE + """,
latest_labelled AS (
  SELECT DISTINCT * FROM (SELECT source, matchId, betId, participant1, participant2, line, label, odds, captured_at,
                                 max(captured_at) OVER (PARTITION BY source, matchId, betId) AS last_at FROM quotes)
  WHERE captured_at = last_at
),
fair AS (
  SELECT *, (1 / odds[1]) / (1 / odds[1] + 1 / odds[2]) AS fair FROM latest_labelled
  WHERE len(odds) = 2 AND odds[1] > 0 AND odds[2] > 0 AND label IS NOT NULL
),
met AS (
  SELECT a.label AS label_a, b.label AS label_b, count(*) AS meetings, avg(abs(a.fair - b.fair)) AS gap
  FROM fair a JOIN fair b USING (participant1, participant2, line)
  WHERE a.source = 'book_a' AND b.source = 'book_b' GROUP BY ALL
)
SELECT m.*, a.criteria AS criteria_a, b.criteria AS criteria_b,
       m.meetings >= 5 AND NOT EXISTS (
         SELECT 1 FROM met o WHERE o.meetings >= 5 AND (o.label_a = m.label_a OR o.label_b = m.label_b)
           AND round(o.gap, 6) < round(m.gap, 6)) AS same_market
FROM met m LEFT JOIN aliases a ON a.source = 'book_a' AND a.label = m.label_a
LEFT JOIN aliases b ON b.source = 'book_b' AND b.label = m.label_b"""

CRAWL_SESSIONS_SQL = "WITH " + OFFERS_CTE + """,
steps AS (
  SELECT *, CASE WHEN captured_at - lag(captured_at) OVER w < INTERVAL 1 HOUR THEN 0 ELSE 1 END AS starts
  FROM offers WINDOW w AS (PARTITION BY source ORDER BY captured_at)
),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY source ORDER BY captured_at RANGE UNBOUNDED PRECEDING) AS session FROM steps),
sessions AS (
  SELECT source, session, min(captured_at) AS started_at, max(captured_at) AS ended_at, count(DISTINCT matchId) AS fixtures,
         count(DISTINCT (matchId, betId)) AS offers
  FROM numbered GROUP BY source, session
)
SELECT source, started_at, ended_at, fixtures, offers,
       (epoch_us(lead(started_at) OVER (PARTITION BY source ORDER BY session)) - epoch_us(ended_at)) // 1000000 AS down_seconds
FROM sessions"""

ALIAS_SWITCH_REPORT_SQL = ("WITH " + CATALOG_CTE + "," + QUOTES_CTE + """,
relabelled AS (
  SELECT q.* REPLACE (c.criteria AS criteria) FROM quotes q LEFT JOIN catalog c ON c.source = q.source AND c.label = q.label
),""" + LINKS_CTE + "," + ",".join(
    (LATEST_CTE.replace("latest", f"{name}_latest").replace("FROM quotes)", f"FROM {table})") + f""",
{name}_offers AS (SELECT * REPLACE (matchId || '/' || betId AS matchId) FROM {name}_latest_flat),"""
     + pairing_sql(f"SELECT * FROM {name}_offers", MATCH_KEY)
     .replace("pool_linked", f"{name}_pool").replace("grouped AS", f"{name}_groups AS").replace("FROM grouped", f"FROM {name}_groups")
     .replace("pairs AS", f"{name}_pairs AS"))
    for name, table in (("old", "quotes"), ("new", "relabelled"))) + """
SELECT split_part(matchIds[1], '/', 1) AS a_match_id, split_part(matchIds[1], '/', 2) AS a_bet_id,
       split_part(matchIds[2], '/', 1) AS b_match_id, split_part(matchIds[2], '/', 2) AS b_bet_id,
       o.criteria AS old_criteria, n.criteria AS new_criteria,
       CASE WHEN n.criteria IS NULL THEN 'lost' WHEN o.criteria IS NULL THEN 'gained' ELSE 'kept' END AS change,
       coalesce(o.arbitrage, n.arbitrage) AS arbitrage
FROM old_pairs o FULL JOIN new_pairs n USING (matchIds)""")

OVER_UNDER_MIDDLES_SQL = "WITH " + QUOTES_CTE + "," + LATEST_CTE + """,
bets AS (
  SELECT 'book_a' AS source, CAST(matchId AS VARCHAR) AS matchId, CAST(betId AS VARCHAR) AS betId, captured_at,
         list_transform(rawData.options, lambda o: struct_pack(
           side := regexp_extract(o.name.value, '^(Over|Under) ', 1),
           line := TRY_CAST(replace(regexp_extract(o.name.value, '^(Over|Under) ([0-9]+([.,][0-9]+)?)$', 2), ',', '.') AS DOUBLE),
           price := o.price.odds)) AS bets
  FROM book_a_offers
  UNION ALL
  SELECT 'book_b', CAST(matchId AS VARCHAR), CAST(betId AS VARCHAR), captured_at,
         list_transform(rawData.outcomes, lambda o: struct_pack(side := o.englishLabel, line := o.line / 1000, price := o.odds / 1000))
  FROM book_b_offers
),
two_sided AS (
  SELECT DISTINCT q.source, q.matchId, q.betId, q.participant1, q.participant2, """ + _instant("q.startDate") + """ AS kickoff, q.criteria,
         list_filter(b.bets, lambda x: x.side = 'Over')[1] AS o, list_filter(b.bets, lambda x: x.side = 'Under')[1] AS u
  FROM latest_flat q JOIN bets b USING (source, matchId, betId, captured_at) WHERE len(b.bets) = 2
),
usable AS (
  SELECT * FROM two_sided WHERE o.price > 0 AND u.price > 0 AND o.line = u.line AND kickoff IS NOT NULL AND criteria IS NOT NULL
)
SELECT a.source AS over_source, a.matchId AS over_match_id, a.betId AS over_bet_id, b.source AS under_source,
       b.matchId AS under_match_id, b.betId AS under_bet_id, participant1, participant2, kickoff, criteria,
       a.o.line AS over_line, a.o.price AS over_price, b.u.line AS under_line, b.u.price AS under_price,
       1 / a.o.price + 1 / b.u.price - 1 AS chance_needed
FROM usable a JOIN usable b USING (participant1, participant2, kickoff, criteria)
WHERE a.source <> b.source AND EXISTS (SELECT 1 FROM range(0, 500) r(n) WHERE n > a.o.line AND n < b.u.line)"""

# Raw offers of all valid football details, without the listing and kick-off windows of the crawl jobs.
EVERY_OFFER_CTE = (PAYLOAD_BASE_CTE + "," + CRAWL_A_BODY.split("    AND json_extract_string(k.body, '$.fixture.id') IN")[0] + "),"
                   + CRAWL_B_BODY.split("    AND json_extract_string(k.body, '$.events[0].id') IN")[0] + ")")
_DATED = "SELECT c.*, p.captured_at, CAST(NULL AS TIMESTAMPTZ) AS landed_at FROM {} c JOIN (SELECT DISTINCT payload_id, captured_at FROM api_payloads) p USING (payload_id)"

DAILY_CRAWL_CYCLE_SQL = ("WITH " + EVERY_OFFER_CTE + f""",
dated_a AS ({_DATED.format("crawl_a")}),
dated_b AS ({_DATED.format("crawl_b")}),""" + QUOTES_CTE.replace("FROM book_a_offers", "FROM dated_a").replace("FROM book_b_offers", "FROM dated_b") + """,
daily AS (SELECT *, CAST(timezone('UTC', captured_at) AS DATE) AS run_day FROM quotes),""" + LINKS_CTE + ","
    + pairing_sql("SELECT * FROM daily", ["run_day", *MATCH_KEY]) + """
SELECT run_day, participant1, participant2, line, criteria, grouped_odds, sources, matchIds, urls, arbitrage, sport FROM pairs""")

STREAM_QUOTE_PAIRING_SQL = "WITH " + QUOTES_CTE + """,
pool AS (
  SELECT DISTINCT source, matchId, betId, captured_at, participant1, participant2, line, criteria, odds FROM quotes
  WHERE criteria IS NOT NULL AND landed_at - captured_at <= INTERVAL 72 HOUR
),
met AS (
  SELECT q.*, o.matchId AS other_match_id, o.betId AS other_bet_id, o.captured_at AS other_captured_at, o.odds AS other_odds,
         row_number() OVER (PARTITION BY q.source, q.matchId, q.betId, q.captured_at ORDER BY o.captured_at DESC, o.matchId, o.betId) AS place
  FROM pool q JOIN pool o ON o.criteria = q.criteria AND o.source <> q.source AND o.captured_at <= q.captured_at
    AND o.captured_at >= q.captured_at - INTERVAL 24 HOUR AND o.participant1 IS NOT DISTINCT FROM q.participant1
    AND o.participant2 IS NOT DISTINCT FROM q.participant2 AND o.line IS NOT DISTINCT FROM q.line
)
SELECT source, matchId, betId, captured_at, participant1, participant2, line, criteria, other_match_id, other_bet_id, other_captured_at,
       CASE WHEN source = 'book_a' THEN """ + _margin("odds", "other_odds") + " ELSE " + _margin("other_odds", "odds") + """ END AS arbitrage
FROM met WHERE place = 1"""

MATCH_RESULT_ARBITRAGE_SQL = "WITH " + QUARANTINE_CTE + """,
details AS (
  SELECT source, payload_id, captured_at, body,
         CASE WHEN source = 'book_a' THEN json_extract_string(body, '$.fixture.participants[0].name.value') ELSE json_extract_string(body, '$.events[0].homeName') END AS home,
         CASE WHEN source = 'book_a' THEN json_extract_string(body, '$.fixture.participants[1].name.value') ELSE json_extract_string(body, '$.events[0].awayName') END AS away,
         CASE WHEN source = 'book_a' THEN json_extract_string(body, '$.fixture.startDate') ELSE json_extract_string(body, '$.events[0].start') END AS start,
         CASE WHEN source = 'book_a' THEN json_extract_string(body, '$.fixture.sport.name.value') ELSE json_extract_string(body, '$.events[0].sport') END AS sport,
         CASE WHEN source = 'book_a' THEN json_extract(body, '$.fixture.optionMarkets[*]') ELSE json_extract(body, '$.betOffers[*]') END AS markets
  FROM quarantine WHERE kind = 'detail' AND reason IS NULL
),
each_market AS (SELECT *, unnest(markets) AS m, generate_subscripts(markets, 1) AS pos FROM details WHERE lower(sport) = 'football'),
three_options AS (
  SELECT *, """ + _instant("start") + """ AS kickoff,
    CASE WHEN source = 'book_a'
         THEN list_transform(json_extract(m, '$.options[*]'), lambda o: struct_pack(name := json_extract_string(o, '$.name.value'), price := TRY_CAST(json_extract_string(o, '$.price.odds') AS DOUBLE)))
         ELSE list_transform(json_extract(m, '$.outcomes[*]'), lambda o: struct_pack(name := json_extract_string(o, '$.englishLabel'), price := TRY_CAST(json_extract_string(o, '$.odds') AS DOUBLE) / 1000))
    END AS options,
    CASE WHEN source = 'book_a' THEN [home, 'X', away] ELSE ['1', 'X', '2'] END AS names
  FROM each_market
  WHERE CASE WHEN source = 'book_a' THEN json_extract_string(m, '$.name.value') = 'Match Result' ELSE json_extract_string(m, '$.criterion.englishLabel') = 'Full Time' END
),
result_prices AS (
  SELECT source, home, away, kickoff, list_transform(names, lambda n: list_filter(options, lambda o: o.name = n)[1].price) AS prices,
         row_number() OVER (PARTITION BY source, home, away, kickoff ORDER BY captured_at DESC, payload_id, pos DESC) AS place
  FROM three_options
  WHERE kickoff IS NOT NULL AND len(options) = 3 AND len(list_distinct(names)) = 3
    AND len(list_filter(names, lambda n: len(list_filter(options, lambda o: o.name = n AND o.price > 0)) = 1)) = 3
),
best AS (
  SELECT home, away, kickoff, count(*) AS books, max(prices[1]) AS h, max(prices[2]) AS d, max(prices[3]) AS a,
         list(struct_pack(source := source, prices := prices) ORDER BY source) AS every
  FROM result_prices WHERE place = 1 GROUP BY ALL
)
SELECT home AS participant1, away AS participant2, kickoff, h AS home_price, list_filter(every, lambda e: e.prices[1] = h)[1].source AS home_source,
       d AS draw_price, list_filter(every, lambda e: e.prices[2] = d)[1].source AS draw_source,
       a AS away_price, list_filter(every, lambda e: e.prices[3] = a)[1].source AS away_source, 100 * (1 - 1 / h - 1 / d - 1 / a) AS margin
FROM best WHERE books = 2"""

PRICE_LEADERS_SQL = "WITH " + QUOTES_CTE + """,
usable AS (
  SELECT DISTINCT source, matchId, betId, participant1, participant2, """ + _instant("startDate") + """ AS kickoff, criteria, line, captured_at,
         odds[2] / (odds[1] + odds[2]) AS chance
  FROM quotes WHERE criteria IS NOT NULL AND len(odds) = 2 AND odds[1] > 0 AND odds[2] > 0
),
series AS (
  SELECT *, lag(chance) OVER w AS before FROM usable WHERE kickoff IS NOT NULL
  WINDOW w AS (PARTITION BY source, matchId, betId, participant1, participant2, kickoff, criteria, line ORDER BY captured_at)
),
moves AS (SELECT *, round(chance - before, 9) AS move FROM series WHERE abs(round(chance - before, 9)) >= 0.02),
cases AS (
  SELECT m.source, m.criteria, m.matchId, m.betId, m.captured_at, m.move, o.source AS s, o.matchId AS om, o.betId AS ob,
         arg_max(o.chance, o.captured_at) FILTER (o.captured_at <= m.captured_at) AS old,
         arg_min(o.chance, o.captured_at) FILTER (o.captured_at > m.captured_at) AS new,
         min(o.captured_at) FILTER (o.captured_at > m.captured_at) AS new_at
  FROM moves m JOIN series o ON o.source <> m.source AND o.criteria = m.criteria AND o.kickoff = m.kickoff AND o.line IS NOT DISTINCT FROM m.line
    AND o.participant1 IS NOT DISTINCT FROM m.participant1 AND o.participant2 IS NOT DISTINCT FROM m.participant2
  GROUP BY ALL
),
judged AS (
  SELECT *, abs(round(new - old, 9)) >= 0.02 AND sign(round(new - old, 9)) = sign(move) AS followed
  FROM cases WHERE old IS NOT NULL AND new IS NOT NULL
)
SELECT criteria, source, count(*) AS cases, count(*) FILTER (followed) AS followed, count(*) FILTER (followed) / count(*) AS follow_rate,
       avg((epoch_us(new_at) - epoch_us(captured_at)) / 1e6) FILTER (followed) AS avg_delay_seconds
FROM judged GROUP BY criteria, source"""

ANALYSIS_SQL = {
    "price_leaders": PRICE_LEADERS_SQL,
    "match_result_arbitrage": MATCH_RESULT_ARBITRAGE_SQL,
    "stream_quote_pairing": STREAM_QUOTE_PAIRING_SQL,
    "daily_crawl_cycle": DAILY_CRAWL_CYCLE_SQL,
    "bookmaker_alias_catalog": BOOKMAKER_ALIAS_CATALOG_SQL,
    "labels_matched_by_price": LABELS_MATCHED_BY_PRICE_SQL,
    "crawl_sessions": CRAWL_SESSIONS_SQL,
    "alias_switch_report": ALIAS_SWITCH_REPORT_SQL,
    "over_under_middles": OVER_UNDER_MIDDLES_SQL,
}
