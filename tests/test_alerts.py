"""Positive-margin alerts against a brute-force replay of every arrival instant."""

import os

from compare import diff, duck_connect, duck_rows, spark_rows
from oddsflow.plans import queries
from oddsflow.plans.reference_sql import QUOTES_CTE, _margin

# Re-evaluates the latest-quote pairing after each distinct arrival instant.
BRUTE_FORCE_ALERTS_SQL = "WITH " + QUOTES_CTE + """,
instants AS (SELECT DISTINCT landed_at AS inst FROM quotes),
known AS (
  SELECT i.inst, q.source, q.matchId, q.betId, q.captured_at,
         struct_pack(participant1 := q.participant1, participant2 := q.participant2, line := q.line,
                     criteria := q.criteria, odds := q.odds) AS v
  FROM instants i JOIN quotes q ON q.landed_at <= i.inst
),
latest AS (
  SELECT inst, source, matchId, arg_max(v, struct_pack(c := captured_at, v := v)) AS v
  FROM known GROUP BY inst, source, matchId, betId
),
grouped AS (
  SELECT inst, v.participant1 AS participant1, v.participant2 AS participant2, v.line AS line,
         v.criteria AS criteria, count(*) AS n,
         list(struct_pack(source := source, matchId := matchId, odds := v.odds)
              ORDER BY source, matchId) AS qs
  FROM latest WHERE v.criteria IS NOT NULL GROUP BY ALL
),
scored AS (
  SELECT *, """ + _margin("qs[1].odds", "qs[2].odds") + """ AS arbitrage
  FROM grouped WHERE n = 2 AND qs[1].source <> qs[2].source
)
SELECT participant1, participant2, line, criteria, min(inst) AS alert_at,
       arg_min(arbitrage, inst) AS arbitrage, arg_min([qs[1].source, qs[2].source], inst) AS sources,
       arg_min([qs[1].matchId, qs[2].matchId], inst) AS matchIds
FROM scored WHERE arbitrage > 0
GROUP BY participant1, participant2, line, criteria"""


def test_alerts_match_brute_force_replay(spark, data_root):
    path = os.path.join(data_root, "sf0.001")
    con = duck_connect(path)
    columns = con.sql(BRUTE_FORCE_ALERTS_SQL).columns
    got = spark_rows(queries.positive_margin_alerts(spark, path), columns)
    want = duck_rows(con, BRUTE_FORCE_ALERTS_SQL, columns)
    assert got == want, diff(got, want)


def test_alerts_with_a_third_bookmaker(spark):
    import datetime as dt

    from oddsflow.operators.alerts import first_alerts

    t = [dt.datetime(2026, 9, 1, h) for h in range(6)]
    schema = ("source STRING, matchId STRING, betId STRING, participant1 STRING, participant2 STRING, "
              "line STRING, criteria STRING, odds ARRAY<DOUBLE>, captured_at TIMESTAMP, landed_at TIMESTAMP")
    key = ("H", "A", "[2.5, 2.5]", "GOALS_OU")
    rows = [
        # market 1: book_a then book_c -> positive pair at t1
        ("book_a", "1", "1", *key, [2.3, 1.65], t[0], t[0]),
        ("book_c", "9", "9", *key, [2.0, 1.9], t[1], t[1]),
        # market 2: three bookmakers at once, never exactly two
        ("book_a", "2", "2", "H2", "A2", "[2.5, 2.5]", "GOALS_OU", [2.3, 1.65], t[0], t[2]),
        ("book_b", "3", "3", "H2", "A2", "[2.5, 2.5]", "GOALS_OU", [2.0, 1.9], t[0], t[2]),
        ("book_c", "4", "4", "H2", "A2", "[2.5, 2.5]", "GOALS_OU", [2.0, 1.9], t[0], t[2]),
        # market 3: two from book_b only
        ("book_b", "5", "5", "H3", "A3", "[Yes, No]", "BTTS", [3.0, 3.0], t[0], t[3]),
        ("book_b", "6", "6", "H3", "A3", "[Yes, No]", "BTTS", [3.0, 3.0], t[0], t[3]),
    ]
    alerts = first_alerts(spark.createDataFrame(rows, schema)).collect()
    assert len(alerts) == 1
    alert = alerts[0]
    assert (alert.participant1, alert.alert_at) == ("H", t[1])
    assert alert.sources == ["book_a", "book_c"] and alert.matchIds == ["1", "9"]
    assert abs(alert.arbitrage - 3.89016) < 1e-5
