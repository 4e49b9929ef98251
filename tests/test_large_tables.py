"""Execution plans for large tables, tested by lowering size thresholds on a small synthetic fleet."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from meterlab.models import appliances, neighbours
from meterlab.operators import events, panels
from meterlab.operators.cleaning import clean_readings
from meterlab.operators.date_ranges import RequestRanges
from meterlab.operators.series import (
    ROWS_PER_TASK_SETTING,
    BlockLayout,
    build_deduplicated_series,
)
from meterlab.operators.usage import readings_to_usage
from meterlab.plans import upkeep
from meterlab.schema import MEASURES, SUB_METERS
from meterlab.sources import monthly_table
from meterlab.sources.scratch import store
from tests.builders import at, make_df, readings, make_series, collect_sorted_tuples
from tests.compare import assert_same_rows
from tests.test_execution_plans import executed_plan

N_ROWS, ROWS_PER_TASK = 480, 40


@pytest.fixture(scope="module")
def fleet(spark):
    """Hourly readings with gaps for four meters, over five days spanning a month boundary."""
    values = [None if hour % 23 < 2 else float(hour % 9) for hour in range(N_ROWS // 4)]
    minutes = [60 * hour for hour in range(len(values))]
    other_measures = dict.fromkeys(MEASURES[1:], values)
    meter_series = [
        make_series(values, "2008-02-27", meter, minutes, **other_measures)
        for meter in range(4)
    ]
    return store(readings(spark, [row for rows in meter_series for row in rows]))


@pytest.fixture
def small_tasks(configure):
    configure(ROWS_PER_TASK_SETTING, ROWS_PER_TASK)


@pytest.fixture
def large_tables(small_tasks, monkeypatch):
    monkeypatch.setattr(monthly_table, "_SMALL_TABLE_BYTES", 0)
    monkeypatch.setattr(monthly_table, "_SMALL_CHANGE_BYTES", 0)


@pytest.fixture
def updates(spark):
    """A deletion adjacent to a gap, a correction and a late-arriving reading."""
    received_at = at("2008-03-05")
    rows = [
        (1, 1, at("2008-02-27 22:00"), received_at, True),
        (2, 2, at("2008-03-01 00:00"), received_at, False, *[50.0] * 7),
        (3, 2, at("2008-03-02 00:30"), received_at, False, *[60.0] * 7),
    ]
    return make_df(spark, "reading_updates", rows)


@pytest.fixture
def written(monkeypatch):
    """Capture DataFrames written as Parquet, keyed by the last two segments of the output path."""
    dfs_by_path = {}
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path, **options):
        dfs_by_path["/".join(path.split("/")[-2:])] = writer._df
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return dfs_by_path


def has_shuffle_after_union(plan):
    return "Exchange" in plan.partition("Union")[0]


def min_block_partitions(plan):
    repartition_pattern = (
        r"hashpartitioning\(meter_id#\d+L, block#\d+L, (\d+)\), REPARTITION_BY_NUM"
    )
    return min(map(int, re.findall(repartition_pattern, plan)), default=0)


def test_cycle_detection_scales_partitions_with_row_count(fleet, small_tasks, capsys):
    cycles_df, expected_df = (
        events.circuit_cycles(
            build_deduplicated_series(fleet, SUB_METERS, layout), min_rows=1
        )
        for layout in (None, BlockLayout())
    )
    assert (
        min_block_partitions(executed_plan(cycles_df, capsys)) >= N_ROWS / ROWS_PER_TASK
    )
    assert_same_rows(cycles_df, expected_df)


def test_activation_detection_uses_bounded_partitions_and_shuffled_hash_join(
    fleet, small_tasks, capsys
):
    plan = executed_plan(
        appliances._aggregate_runs_by_kind(build_deduplicated_series(fleet), 0.12),
        capsys,
    )
    assert min_block_partitions(plan) >= N_ROWS / ROWS_PER_TASK
    assert re.findall(r"\w+Join", plan) == ["ShuffledHashJoin"]


def test_read_joins_only_rows_near_deleted_keys(spark, fleet, warehouse, large_tables):
    table = warehouse.readings("readings")
    table.overwrite(fleet)
    for power in (70, 80):
        table.upsert(readings(spark, make_series([power], "2008-03-01 01:01")))
    scanned_df, joined_df = table._current_rows(None)
    assert (scanned_df.count(), joined_df.count()) == (N_ROWS, 1)
    assert table.read().filter("global_active_power = 70").isEmpty()


def test_compaction_does_not_shuffle_unchanged_rows(
    spark, fleet, warehouse, large_tables, written, capsys
):
    table = warehouse.readings("readings")
    table.overwrite(fleet)
    table.upsert(
        readings(spark, make_series([70, 80], "2008-02-29 23:00", minutes=[0, 60]))
    )
    expected_df = store(table.read())
    table.compact()
    assert not has_shuffle_after_union(
        executed_plan(written["readings/version=2"], capsys)
    )
    assert_same_rows(upkeep.compact_table(warehouse, "readings"), expected_df)


@pytest.mark.parametrize("panel", [panels.hourly_by_day_type, panels.load_curve])
def test_date_range_curves_are_preaggregated_per_meter_day(
    spark, fleet, monkeypatch, panel
):
    request = (1, 1, at("2008-02-28").date(), at("2008-03-01").date(), 0.2, 0.12, 6, 22)
    selection = RequestRanges(make_df(spark, "dashboard_requests", [request]))
    row_counts = []
    original_combine = selection.combine

    def combine_spy(daily_df, facts, by=()):
        row_counts.append(daily_df.count())
        return original_combine(daily_df, facts, by)

    monkeypatch.setattr(selection, "combine", combine_spy)
    assert panel(readings_to_usage(fleet), selection).count() == 24
    assert row_counts == [4 * 5]


def test_neighbour_search_compares_all_pairs_per_cell_in_one_shuffle(
    spark, configure, monkeypatch, capsys
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(neighbours, "_PACK_SIZE", 2)
    rows = [(meter, meter % 2, [float(meter), 1.0]) for meter in range(14)]
    homes_df = make_df(spark, "meter_id bigint, cell bigint, shape array<double>", rows)
    matches_df = neighbours._search(homes_df, homes_df, 14)
    assert executed_plan(matches_df, capsys).count("Exchange hashpartitioning") == 1
    assert collect_sorted_tuples(matches_df) == [
        (a, b, abs(a - b)) for a in range(14) for b in range(a % 2, 14, 2)
    ]
