"""The physical plans the jobs rely on."""

import os

import pytest

from oddsflow.plans import queries
from oddsflow.sources import tables as T

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas",
                "MapInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("name", ["opportunities", "latest_quote_per_offer", "aligned_arbitrage",
                                  "odds_movement", "discarded_group_report", "kickoff_aware_pairing"])
def test_no_python_evaluation(spark, sf, name):
    plan = plan_of(getattr(queries, name)(spark, sf))
    assert not any(node in plan for node in PYTHON_NODES)


def test_alias_and_link_lookups_are_broadcast(spark, sf):
    plan = plan_of(queries.opportunities(spark, sf))
    assert plan.count("BroadcastHashJoin") >= 3  # two alias lookups, one link lookup
    assert "SortMergeJoin" not in plan


def test_pairing_combines_map_side(spark, sf):
    plan = plan_of(queries.opportunities(spark, sf))
    assert "partial_count" in plan and "partial_min" in plan and "partial_max" in plan


def test_latest_quote_is_an_aggregate_not_a_window(spark, sf):
    plan = plan_of(queries.latest_quote_per_offer(spark, sf))
    assert "Window" not in plan and "partial_max" in plan


def test_scans_read_only_needed_columns(spark, sf):
    plan = plan_of(queries.opportunities(spark, sf))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans
    for scan in scans:
        read_schema = scan.split("ReadSchema:")[1]
        assert "cutOffDate" not in read_schema and "region" not in read_schema
        assert "landed_at" not in read_schema


@pytest.mark.parametrize("query", [queries.market_depth_per_fixture, queries.approx_fixtures_per_competition])
def test_counts_per_fixture_read_each_offer_table_once(spark, sf, query):
    plan = plan_of(query(spark, sf))
    assert plan.count("book_a_offers.parquet") == plan.count("book_b_offers.parquet") == 1
