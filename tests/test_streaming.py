"""Test streaming jobs across batch boundaries, restarts and replays. Each delivery restarts the query."""

import os
import random
import time
from itertools import count, pairwise

import pyarrow.parquet as pq
import pytest

from meterlab.plans import ingest
from meterlab.schema import POWER, RAW_TABLE, TABLE_SCHEMAS, TS
from meterlab.sources import storage
from meterlab.sources.inputs import read_table, table_path
from meterlab.streaming import feeds, gaps, loading, monitoring
from tests.builders import (
    HEADER,
    make_arrow_table,
    at,
    readings,
    make_series,
    collect_sorted_tuples,
)
from tests.compare import assert_same_rows, run_equivalent_sql
from tests.faults import stopped_at

ORDER_INDEPENDENT_JOBS = {
    "stream_range_alerts": (RAW_TABLE, monitoring.RangeAlerts),
    "stream_district_load": (RAW_TABLE, monitoring.DistrictLoad),
    "stream_daily_cost": (RAW_TABLE, monitoring.DailyCost),
    "stream_reporting_sessions": (RAW_TABLE, monitoring.ReportingSessions),
    "stream_update_lateness": ("reading_updates", monitoring.UpdateLateness),
    "stream_reading_upserts": ("reading_updates", loading.ReadingUpserts),
}


class LandingZone:
    """A landing directory for test batches. Each file's mtime is 30 days before the previous file's."""

    def __init__(self, spark, folder, table=RAW_TABLE):
        folder.mkdir()
        self.folder = folder
        self.table = table
        self.numbers = count()
        self.feed = feeds.read_parquet_stream(spark, str(folder), TABLE_SCHEMAS[table])

    def deliver(self, rows, job):
        file_index = next(self.numbers)
        pq.write_table(
            make_arrow_table(self.table, rows), self.folder / f"{file_index}.parquet"
        )
        backdate(self.folder / f"{file_index}.parquet", days=30 * file_index)
        job.catch_up(self.feed)


def backdate(path, days):
    timestamp = time.time() - days * 86_400
    os.utime(path, (timestamp, timestamp))


def read_table_rows(folder, table):
    return pq.read_table(table_path(folder, table)).to_pylist()


@pytest.mark.parametrize(
    ("name", "job_class"),
    [
        ("stream_fill_gaps", gaps.GapFilling),
        ("stream_outage_alerts", gaps.OutageAlerts),
    ],
)
def test_gaps_can_span_batch_boundaries(
    spark, warehouse, odd_fleet, tmp_path, name, job_class
):
    rows = read_table_rows(odd_fleet, RAW_TABLE)
    mid_gap_times = ["2008-01-01 00:03", "2008-03-30 02:00", "2008-04-01 00:05"]
    boundaries = map(at, ["2000-01-01", *mid_gap_times, "2020-01-01"])
    batches = [
        [row for row in rows if start <= row[TS] < end]
        for start, end in pairwise(boundaries)
    ]
    landing = LandingZone(spark, tmp_path / "landing")
    job = job_class(warehouse)
    landing.deliver(batches[0], job)
    with stopped_at(storage, "create_json"):
        landing.deliver(batches[1], job)
    for batch in batches[2:]:
        landing.deliver(batch, job)
    assert_same_rows(job.read(), run_equivalent_sql(name, odd_fleet))


def test_reading_is_emitted_once_its_gap_is_resolved(spark, warehouse, tmp_path):
    rows = make_series([1, None, None, 4])
    landing = LandingZone(spark, tmp_path / "landing")
    job = gaps.GapFilling(warehouse)
    landing.deliver(rows[:3], job)
    assert collect_sorted_tuples(job.table.read(), POWER) == [(1,)]
    assert collect_sorted_tuples(job.read(), POWER, "was_filled") == [
        (1, False),
        (1, True),
        (1, True),
    ]

    late_rows = make_series([9], "2008-03-03 11:00")
    other_meter_rows = make_series([7], "2008-03-03 11:00", meter=2)
    landing.deliver(rows[3:] + late_rows + other_meter_rows, job)
    assert collect_sorted_tuples(job.table.read(), POWER) == [
        (1,),
        (2,),
        (3,),
        (4,),
        (7,),
    ]
    assert collect_sorted_tuples(job.late_readings(), POWER) == [(9,)]


def test_state_is_written_incrementally_and_retained_for_idle_meters(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(gaps, "BATCHES_PER_FULL_TAIL", 2)
    idle_rows = make_series([1, None, 3])
    active_rows = make_series([5, 6], meter=2)
    landing = LandingZone(spark, tmp_path / "landing")
    job = gaps.GapFilling(warehouse)
    for batch in (idle_rows[:2], active_rows[:1], active_rows[1:], idle_rows[2:]):
        landing.deliver(batch, job)
    assert collect_sorted_tuples(
        warehouse.read(f"{job.name}_tail/version=1"), "meter_id"
    ) == [(2,)]
    assert collect_sorted_tuples(job.read(), POWER) == [(1,), (2,), (3,), (5,), (6,)]


def test_outage_alert_fires_on_sixteenth_null_and_clears_on_recovery(
    spark, warehouse, tmp_path
):
    rows = make_series([1, *[None] * 20, 2], "2008-03-31 23:50")
    start_ts, alert_ts, cleared_ts = (rows[index][TS] for index in (1, 16, 21))
    landing = LandingZone(spark, tmp_path / "landing")
    job = gaps.OutageAlerts(warehouse)
    landing.deliver(rows[:16], job)
    assert collect_sorted_tuples(job.read()) == []
    landing.deliver(rows[16:17], job)
    assert collect_sorted_tuples(job.read()) == [(1, start_ts, alert_ts, None)]
    landing.deliver(rows[17:], job)
    assert collect_sorted_tuples(job.read()) == [(1, start_ts, alert_ts, cleared_ts)]


def test_batch_committed_before_crash_is_applied_exactly_once(
    spark, warehouse, tmp_path
):
    class CrashAfterCommit(monitoring.UpdateLateness):
        def commit(self, batch, table):
            super().commit(batch, table)
            raise RuntimeError("stopped after the commit")

    update = (1, 1, at("2008-03-01"), at("2008-03-02"), False)
    landing = LandingZone(spark, tmp_path / "landing", "reading_updates")
    with pytest.raises(Exception, match="stopped after the commit"):
        landing.deliver([update], CrashAfterCommit(warehouse))
    job = monitoring.UpdateLateness(warehouse)
    landing.deliver([update, (2, *update[1:])], job)
    assert collect_sorted_tuples(job.read(), "n_updates") == [(2,)]


def test_resuming_from_mismatched_checkpoint_raises(spark, warehouse):
    job = monitoring.ReportingSessions(warehouse)
    job.table.create(job.schema)
    with pytest.raises(RuntimeError, match="different runs"):
        job.process(readings(spark, make_series([1])), batch_id=5)


def test_text_files_are_ingested_incrementally(spark, warehouse, tmp_path):
    partition_dir = tmp_path / "landing" / "meter_id=5"
    partition_dir.mkdir(parents=True)
    job = loading.FileIngest(warehouse)
    stream = feeds.read_text_stream(spark, str(partition_dir.parent))
    (partition_dir / "first.txt").write_text(
        f"{HEADER}\n1/2/2008;00:00:00;1.50;?;230;1;0;0;0\n"
    )
    job.catch_up(stream)
    (partition_dir / "resent.txt").write_text(
        f"{HEADER}\n01/02/2008;0:0:0;1.5;;230;1;-0;0;0\n"
    )
    (partition_dir / "conflicting.txt").write_text(
        f"{HEADER}\n1/2/2008;00:00:00;2;?;230;1;0;0;0\n"
    )
    # The last line of this file is intentionally malformed.
    (partition_dir / "broken.txt").write_text(
        f"{HEADER}\n1/2/2008;00:01:00;3;?;230;1;0;0;0\n#~\n"
    )
    backdate(partition_dir / "conflicting.txt", days=30)
    with stopped_at(storage, "create_json"):
        job.catch_up(stream)
    job.catch_up(stream)

    assert collect_sorted_tuples(job.read(), "meter_id", POWER) == [(5, 1.5), (5, 2)]
    [(file_name, line_no)] = collect_sorted_tuples(
        ingest.read_quarantine(warehouse), "file_name", "line_no"
    )
    assert file_name.endswith("broken.txt") and line_no == 3
