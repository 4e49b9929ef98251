"""Test query edge cases on small inputs with hand-calculated expected results."""

import math
from datetime import date

import pyarrow.parquet as pq
import pytest
from pytest import approx

from meterlab.queries import consumption, loading, network, quality
from meterlab.schema import RAW_TABLE, TABLE_SCHEMAS
from meterlab.sources.inputs import table_path
from tests.builders import make_arrow_table, at, make_series, collect_sorted_tuples


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that runs a query on the given readings and tables. Omitted tables are empty."""

    def run_query(query, readings, **tables):
        for name in TABLE_SCHEMAS:
            rows = readings if name == RAW_TABLE else tables.get(name, [])
            pq.write_table(make_arrow_table(name, rows), table_path(tmp_path, name))
        return collect_sorted_tuples(query(spark, str(tmp_path)))

    return run_query


def make_kwh_reading(kwh, timestamp, meter=1):
    """Build a single one-minute reading with the given energy in kWh."""
    return make_series([60.0 * kwh], timestamp, meter)


def make_full_day_readings(start_date, daily_powers):
    hourly_powers = [power for power in daily_powers for _ in range(24)]
    return make_series(
        hourly_powers, start_date, minutes=range(0, 60 * len(hourly_powers), 60)
    )


def test_restatement_includes_next_month_gap_fill_and_ignores_sub_cent_changes(answer):
    rows = make_series([60, None, 60], "2008-03-31 23:59") + make_kwh_reading(
        1, "2008-03-05 12:00", meter=2
    )
    updates = [(1, 1, at("2008-03-31 23:59"), at("2008-05-01"), False, 180.0)]
    updates += [(2, 2, at("2008-03-05 12:00"), at("2008-05-01"), False, 62.9)]
    assert answer(loading.restate_monthly_bills, rows, reading_updates=updates) == [
        (1, "2008-03", approx(0.12), approx(0.36)),
        (1, "2008-04", approx(0.24), approx(0.36)),
    ]


def test_coincident_peak_is_below_sum_of_peaks_when_peak_hours_differ(answer):
    rows = make_series([2, 4, 1], minutes=[0, 30, 60]) + make_series(
        [1, 3], meter=2, minutes=[0, 60]
    )
    actual = answer(
        network.coincident_peak,
        rows + make_kwh_reading(9, "2008-03-03", 3),
        meters=[(1, 5), (2, 5)],
    )
    assert actual == [(5, "2008-03", at("2008-03-03 12:00"), 4, 2, 6)]


def test_rolling_demand_window_excludes_reading_fifteen_minutes_earlier(answer):
    rows = make_series([16, *[1] * 15], "2008-03-31 23:45") + make_series(
        [9] * 14, meter=2
    )
    assert answer(network.rolling_peak_demand, rows) == [
        (1, "2008-03", approx(2), at("2008-03-31 23:59")),
        (1, "2008-04", approx(1), at("2008-04-01 00:00")),
    ]


def test_peer_median_is_interpolated_for_even_count_and_ties_share_rank(answer):
    rows = [
        row
        for m, kw in enumerate([1, 1, 2, 8, 5])
        for row in make_series([kw], meter=m)
    ]
    meters = [
        (m, None, name) for m, name in enumerate(["flat", " Flat", "FLAT ", "flat", ""])
    ]
    assert [
        row[2:] for row in answer(network.peer_comparison, rows, meters=meters)
    ] == [
        ("flat", 1, 4, 1.5, 1),
        ("flat", 1, 4, 1.5, 1),
        ("flat", 2, 4, 1.5, 3),
        ("flat", 8, 4, 1.5, 4),
        ("unknown", 5, 1, 5, 1),
    ]


def test_rollup_distinguishes_null_district_from_total_and_counts_distinct_meters(
    answer,
):
    rows = (
        make_kwh_reading(1, "2008-03-03 12:00")
        + make_kwh_reading(2, "2008-04-03")
        + make_kwh_reading(4, "2008-03-03", meter=2)
    )
    actual = {
        row[:4]: row[4:]
        for row in answer(network.fleet_energy_rollup, rows, meters=[(1, 5)])
    }
    assert len(actual) == 8
    assert actual[False, True, 5, None] == (1, 3, 1, approx(0.44))
    assert actual[False, True, None, None] == (1, 4, 0, approx(0.48))
    assert actual[True, True, None, None] == (2, 7, 1, approx(0.92))


def test_peak_window_includes_start_hour_and_excludes_end_hour(answer):
    rows = (
        make_kwh_reading(1, "2008-01-01 00:00")
        + make_kwh_reading(2, "2008-12-31 23:59")
        + make_kwh_reading(9, "2009-01-01 00:00")
    )
    actual = {row[:2]: row[2:] for row in answer(network.peak_window_sweep, rows)}
    assert len(actual) == 300
    assert [actual[window][0] for window in [(0, 23), (1, 23), (23, 24), (0, 24)]] == [
        1,
        0,
        2,
        3,
    ]
    assert actual[0, 23] == (1, 2, approx(0.44))


def test_year_on_year_compares_same_month_of_previous_year(answer):
    rows = (
        make_series([0], "2006-03-03")
        + make_series([1, 3], "2007-03-03")
        + make_series([3], "2008-03-03")
    )
    assert answer(
        consumption.year_on_year_use, rows + make_series([1], "2010-03-03")
    ) == [
        (1, "2006-03", 0, None, None),
        (1, "2007-03", 48, 0, None),
        (1, "2008-03", 72, 48, 1.5),
        (1, "2010-03", 24, None, None),
    ]


def test_daily_z_score_uses_sample_stddev_of_seven_prior_days(answer):
    rows = make_full_day_readings(
        "2008-03-01", [1, 1, 1, 2, 3, 3, 3, 5.5]
    ) + make_full_day_readings("2008-03-31", [9])
    actual = answer(consumption.unusual_days, rows)
    assert actual == [(1, date(2008, 3, 8), 5.5, 2, approx(3.5), True)]


def test_cadence_conflicts_include_null_mismatches_but_not_exact_duplicates(answer):
    rows = make_series([1, 1, 2, None, None, 3], minutes=[0, 0, 1, 1, 1.5, 5])
    assert answer(quality.cadence_audit, rows) == [(1, 6, 4, 1, 1, 3, 210)]


def test_outage_energy_is_estimated_only_for_hours_with_a_mean(answer):
    rows = make_series(
        [6, *[None] * 16, 1], "2008-03-03 12:49", minutes=[*range(17), 200]
    )
    rows += make_series([60], "2008-03-08 12:00") + make_series(
        [1, *[None] * 15, 1], meter=2
    )
    start_ts, end_ts, resumed_ts = (
        at(f"2008-03-03 {time_of_day}") for time_of_day in ("12:50", "13:05", "16:09")
    )
    assert answer(network.long_outages, rows) == [
        (1, start_ts, end_ts, 16, resumed_ts, approx(1))
    ]


def test_circuit_shares_are_computed_from_rounded_totals(answer):
    rows = make_series(
        [60], sub_metering_1=[250], sub_metering_2=[40], sub_metering_3=[350]
    )
    assert answer(consumption.circuit_shares, rows) == [
        (1, "kitchen", 0.3, 27.3),
        (1, "laundry", 0, 0),
        (1, "unmetered", 0.4, 36.4),
        (1, "water_heater_ac", 0.4, 36.4),
    ]


def test_coverage_counts_circuits_only_when_all_three_are_non_null(answer):
    rows = make_series(
        [6, 6], sub_metering_1=[5, 99], sub_metering_2=[5, None], sub_metering_3=[40, 0]
    )
    actual = answer(quality.submeter_coverage, rows + make_series([0], meter=2))
    assert actual == [(1, 25, 75), (2, None, None)]
