"""Team clusters against a brute-force union-find, and the clustered pairing law."""

import os
from collections import defaultdict

import duckdb
import pytest

from compare import duck_connect
from oddsflow.plans import queries

ISO = "[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)"


def brute_force_clusters(con: duckdb.DuckDBPyConnection) -> dict:
    rows = con.sql(f"""
        SELECT 'book_a' AS source, CAST(matchId AS VARCHAR), participant1, participant2, startDate, competition
        FROM book_a_offers
        UNION ALL
        SELECT 'book_b', CAST(matchId AS VARCHAR), participant1, participant2, startDate, competition
        FROM book_b_offers""").fetchall()
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(x, y):
        rx, ry = find(x), find(y)
        if rx != ry:
            parent[max(rx, ry)] = min(rx, ry)

    names = defaultdict(set)
    for source, _, p1, p2, _, _ in rows:
        for team in (p1, p2):
            if team is not None:
                parent.setdefault(f"{source}|{team}", f"{source}|{team}")
                names[source].add(team)
    for team in names["book_a"] & names["book_b"]:
        union(f"book_a|{team}", f"book_b|{team}")
    import re
    from datetime import datetime

    fixtures = defaultdict(set)
    for source, match_id, p1, p2, start, competition in rows:
        if start is None or competition is None or not re.fullmatch(ISO, start):
            continue
        kickoff = datetime.fromisoformat(start.replace("Z", "+00:00"))
        fixtures[source].add((match_id, p1, p2, kickoff, competition))
    by_slot = defaultdict(list)
    for fb in fixtures["book_b"]:
        by_slot[(fb[3], fb[4])].append(fb)
    for fa in fixtures["book_a"]:
        for fb in by_slot[(fa[3], fa[4])]:
            if (fa[1] is not None and fa[1] == fb[1]) or (fa[2] is not None and fa[2] == fb[2]):
                for x, y in ((fa[1], fb[1]), (fa[2], fb[2])):
                    if x is not None and y is not None:
                        union(f"book_a|{x}", f"book_b|{y}")
    members = defaultdict(list)
    for node in parent:
        members[find(node)].append(node)
    result = {}
    for root, nodes in members.items():
        for node in nodes:
            source, team = node.split("|", 1)
            result[(source, team)] = (min(nodes), len(nodes))
    return result


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_team_clusters_match_union_find(spark, data_root, scale):
    path = os.path.join(data_root, scale)
    want = brute_force_clusters(duck_connect(path))
    got = {(r.source, r.team): (r.cluster, r.cluster_size)
           for r in queries.team_name_clusters(spark, path).collect()}
    assert got == want


def test_clustered_pairing_matches_brute_force(spark, data_root):
    import pandas as pd

    from compare import diff, duck_rows, spark_rows
    from oddsflow.plans.reference_sql import LINKS_CTE, QUOTES_CTE, pairing_sql

    path = os.path.join(data_root, "sf0.001")
    con = duck_connect(path)
    clusters = brute_force_clusters(con)
    table = pd.DataFrame([(s, t, c) for (s, t), (c, _) in clusters.items()],
                         columns=["source", "team", "cluster"])
    con.register("team_clusters", table)
    sql = ("WITH " + QUOTES_CTE + """,
clustered AS (
  SELECT q.*, h.cluster AS team1, w.cluster AS team2 FROM quotes q
  LEFT JOIN team_clusters h ON h.source = q.source AND h.team = q.participant1
  LEFT JOIN team_clusters w ON w.source = q.source AND w.team = q.participant2
),""" + LINKS_CTE + "," + pairing_sql("SELECT * FROM clustered", ["team1", "team2", "line", "criteria"]) + """
SELECT team1, team2, line, criteria, grouped_odds, sources, matchIds, urls, arbitrage, sport FROM pairs""")
    columns = con.sql(sql).columns
    got = spark_rows(queries.clustered_team_pairing(spark, path), columns)
    want = duck_rows(con, sql, columns)
    assert got == want, diff(got, want)
