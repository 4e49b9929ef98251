"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest
from meterlab.queries.catalog import get_all_queries
from meterlab.schema import POWER
from tests.builders import readings


def executed_plan(df, capsys):
    df.collect()
    df.explain()
    return capsys.readouterr().out.partition("== Initial Plan ==")[0]


@pytest.fixture
def plan_of(spark, odd_fleet, configure, capsys):
    configure("spark.sql.maxMetadataStringLength", 1000)
    return lambda name: executed_plan(get_all_queries()[name](spark, odd_fleet), capsys)


@pytest.mark.parametrize(
    "name", ["monthly_energy", "circuit_totals", "gap_runs", "long_outages"]
)
def test_readings_are_scanned_and_shuffled_once(plan_of, name):
    plan = plan_of(name)
    assert plan.count("FileScan") == 1
    assert "ReusedExchange" in plan


def test_top_n_query_pushes_down_filter_and_limits_before_shuffle(plan_of):
    plan = plan_of("worst_missing_days")
    assert f"PushedFilters: [IsNull({POWER})]" in plan
    assert re.search("WindowGroupLimit .* Partial", plan)


@pytest.mark.parametrize(
    "name",
    ["range_kpis", "range_daily_energy", "circuit_cycles"],
)
def test_plan_avoids_cross_joins_python_udfs_and_full_series_sorts(plan_of, name):
    plan = plan_of(name)
    assert not re.search("CartesianProduct|NestedLoopJoin|Python|SinglePartition", plan)
    assert not re.search(r"windowspecdefinition\(meter_id#\d+L, reading_ts#", plan)


@pytest.mark.parametrize("name", ["restate_monthly_bills"])
def test_meter_joins_are_salted_when_broadcast_is_disabled(plan_of, configure, name):
    configure("spark.meterlab.maxBroadcastRows", -1)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = plan_of(name)
    assert re.search(r"Join \[meter_id#\d+L, [^]]*salt#", plan)
    assert not re.search(r"Join \[meter_id#\d+L\]", plan)
