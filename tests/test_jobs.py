"""Tests for batch job outputs, failure recovery and idempotency."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from meterlab.operators.cleaning import clean_readings
from meterlab.operators.date_ranges import RequestRanges
from meterlab.plans import ingest, profiling
from meterlab.plans.dashboard import Dashboard
from meterlab.plans.upkeep import compact_table
from meterlab.queries.inputs import ensure_clean_table
from meterlab.schema import CLEAN_TABLE, METER, POWER, RAW_TABLE
from meterlab.sources import storage, text_files
from meterlab.sources.inputs import read_table
from tests.builders import (
    HEADER,
    make_arrow_table,
    at,
    make_file_lines,
    make_df,
    readings,
    make_series,
    collect_sorted_tuples,
)
from tests.compare import assert_same_rows, run_equivalent_sql
from tests.faults import stopped_at


@pytest.fixture(scope="module")
def lines(spark, odd_fleet):
    return read_table(spark, odd_fleet, "meter_file_lines")


@pytest.fixture(scope="module")
def clean_table(spark, odd_fleet):
    return ensure_clean_table(spark, odd_fleet).readings(CLEAN_TABLE)


@pytest.fixture(scope="module")
def clean(clean_table):
    return clean_table.read_with_month()


def make_single_update_df(spark, meter, reading_ts, power):
    return make_df(
        spark,
        "reading_updates",
        [(1, meter, at(reading_ts), at("2008-04-09"), False, power)],
    )


def list_data_files(warehouse, pattern="**"):
    return set(Path(warehouse.root).glob(f"{pattern}/part-*"))


def test_reload_overwrites_raw_table_and_quarantines_rejected_files(spark, warehouse):
    valid_lines = [
        HEADER,
        "1/2/2008;00:00:00;1;1;230;1;0;0;0",
        "1/2/2008;00:01:00;?;?;?;?;?;?;",
    ]
    lines_df = make_file_lines(spark, {7: valid_lines, 8: [*valid_lines, "junk"]})
    for _ in range(2):
        report = ingest.load_files(lines_df, warehouse)
    assert report == ingest.LoadReport(rows_loaded=2, files_loaded=1, files_refused=1)
    assert spark.table(RAW_TABLE).count() == 2
    assert collect_sorted_tuples(ingest.read_quarantine(warehouse)) == [
        (8, None, 4, "field_count", "junk")
    ]


def test_interrupted_load_resumes_without_data_loss_or_duplicates(
    warehouse, lines, odd_fleet
):
    table = warehouse.readings(RAW_TABLE)
    with stopped_at(storage, "create_json", call=3):
        ingest.load_new_files(lines, warehouse, commits=3)
    committed_files = list_data_files(warehouse, f"{RAW_TABLE}/version=1/*")
    (ledger_row_count,) = (
        ingest.read_ledger(warehouse).agg(F.sum("rows_loaded")).first()
    )
    assert ledger_row_count == table.read().count()

    for _ in range(2):
        ingest.load_new_files(lines, warehouse, commits=1)
    assert committed_files and committed_files <= list_data_files(warehouse)
    assert table.snapshot().version == 2
    assert_same_rows(table.read(), run_equivalent_sql("ingest_readings", odd_fleet))


def test_folder_load_quarantines_invalid_files_and_retries_only_modified_files(
    spark, warehouse, tmp_path, monkeypatch
):
    valid_text = f"{HEADER}\n1/2/2008;00:00:00;1;1;230;1;0;0;0\n"
    # The malformed line is synthetic test data.
    contents = {
        "meter_id=-7/a b [1]%20.txt": valid_text,
        "meter_id=x/b.txt": valid_text,
    }
    contents |= {"meter_id=3/c.txt": f"{valid_text}junk", "meter_id=4/d e.txt": ""}
    input_dir = tmp_path / "files"
    for name, text in contents.items():
        (input_dir / name).parent.mkdir(parents=True)
        (input_dir / name).write_text(text)
    assert ingest.load_new_from_folder(str(input_dir), warehouse) == ingest.LoadReport(
        1, 1, 3
    )
    reasons = collect_sorted_tuples(
        ingest.read_quarantine(warehouse), "file_name", "reason"
    )
    assert [reason for _, reason in reasons] == ["field_count", "header", "meter"]

    opened_paths = []
    original_read_lines = text_files.read_lines
    monkeypatch.setattr(
        text_files,
        "read_lines",
        lambda *args: opened_paths.extend(args[1:]) or original_read_lines(*args),
    )
    for name in ("meter_id=3/c.txt", "meter_id=4/d e.txt"):
        (input_dir / name).write_text(valid_text)
    for _ in range(2):
        assert ingest.load_new_from_folder(
            str(input_dir), warehouse
        ) == ingest.LoadReport(3, 3, 1)
    assert sorted(Path(path).name for path in opened_paths) == ["c.txt", "d e.txt"]
    assert collect_sorted_tuples(spark.table(RAW_TABLE), METER) == [(-7,), (3,), (4,)]
    assert collect_sorted_tuples(ingest.read_quarantine(warehouse), "reason") == [
        ("meter",)
    ]


def test_compaction_does_not_commit_ledger_of_interrupted_load(spark, warehouse):
    files = {n: [HEADER, f"{n}/2/2008;00:00:00;1;1;230;1;0;0;0"] for n in (1, 2, 3)}
    with stopped_at(storage, "create_json", call=4):
        ingest.load_new_files(make_file_lines(spark, files), warehouse, commits=3)
    assert compact_table(warehouse, RAW_TABLE).count() == 2
    assert ingest.read_ledger(warehouse).count() == 2


def test_load_raises_when_raw_table_and_ledger_row_counts_differ(spark, warehouse):
    warehouse.readings(RAW_TABLE).overwrite(readings(spark, make_series([1])))
    with pytest.raises(RuntimeError, match="has 1 rows, the ledger 0"):
        ingest.load_new_files(make_file_lines(spark, {}), warehouse)


def test_clean_table_is_reused_only_for_unchanged_raw_files(spark, tmp_path):
    def prepare_clean_table(dir_name, powers=None):
        if powers:
            (tmp_path / dir_name).mkdir(exist_ok=True)
            raw_path = tmp_path / dir_name / f"{RAW_TABLE}.parquet"
            pq.write_table(make_arrow_table(RAW_TABLE, make_series(powers)), raw_path)
        return ensure_clean_table(spark, str(tmp_path / dir_name)).readings(CLEAN_TABLE)

    table_a = prepare_clean_table("a", [1])
    table_b = prepare_clean_table("b", [2])
    assert prepare_clean_table("a").path == table_a.path != table_b.path
    assert collect_sorted_tuples(prepare_clean_table("a", [3, 4]).read(), POWER) == [
        (3,),
        (4,),
    ]


def test_daily_profiles_are_written_sorted_per_meter(spark, warehouse):
    minute_offsets = [
        1440 * day + minute for day in range(20) for minute in range(day % 7 + 1)
    ]
    rows = [
        row
        for m in (2, 1)
        for row in make_series(
            [None] * len(minute_offsets), meter=m, minutes=minute_offsets
        )
    ]
    warehouse.readings(RAW_TABLE).overwrite(readings(spark, rows))
    assert len(profiling.clean_and_profile(warehouse)) == 12
    for name, sort_column in {
        "daily_missing": "day",
        "worst_missing_days": "position",
    }.items():
        [profile] = map(pq.read_table, list_data_files(warehouse, name))
        assert profile == profile.sort_by(
            [(METER, "ascending"), (sort_column, "ascending")]
        )


def test_fleet_dashboard_matches_per_meter_requests(spark, clean):
    meters = collect_sorted_tuples(clean.select(METER).distinct())
    requests = [(meter, meter, None, None, 0.20, 0.12, 6, 22) for (meter,) in meters]
    with Dashboard(clean) as dashboard:
        request_panels = dashboard.panels(
            RequestRanges(make_df(spark, "dashboard_requests", requests))
        )
        for name, panel_df in dashboard.panels().items():
            assert_same_rows(panel_df, request_panels[name].drop("request_id"))
