"""Tests for billing, reports and dashboard KPIs against hand-calculated results."""

from datetime import date

import pytest
from meterlab.operators import billing, panels, profiles
from meterlab.operators.date_ranges import FleetRange
from tests.builders import make_df, collect_sorted_tuples

_USAGE_SCHEMA = (
    "meter_id bigint, day date, hour_of_day int, n_rows bigint, n_power bigint, kw_sum double, "
    "laundry_wh double, water_heater_ac_wh double"
)
PEAK, NIGHT = 12, 2


def hour(day, kwh, hour_of_day=PEAK, meter=1, n_rows=1, laundry_kwh=0, heater_kwh=0):
    power_stats = (0, None) if kwh is None else (n_rows, kwh * 60)
    circuit_wh = (laundry_kwh * 1e3, heater_kwh * 1e3)
    return (
        meter,
        date.fromisoformat(day),
        hour_of_day,
        n_rows,
        *power_stats,
        *circuit_wh,
    )


@pytest.fixture
def usage(spark):
    return lambda *hourly_rows: make_df(spark, _USAGE_SCHEMA, hourly_rows)


def test_annual_bills_include_intermediate_years_without_readings(usage):
    usage_df = usage(
        hour("2007-05-01", 100), hour("2007-06-01", 50, NIGHT), hour("2009-01-01", None)
    )
    assert collect_sorted_tuples(billing.annual_bills(usage_df)) == [
        (1, 2007, 150, 100, 50, 27, 26, -1),
        (1, 2008, 0, 0, 0, 0, 0, 0),
        (1, 2009, 0, 0, 0, 0, 0, 0),
    ]


def test_monthly_energy_is_null_when_all_power_is_missing(usage):
    monthly_df = profiles.monthly_energy(usage(hour("2008-03-01", None)))
    assert collect_sorted_tuples(monthly_df) == [(1, "2008-03", None)]


def test_kpis_include_end_date_and_meters_without_readings_in_range(usage):
    usage_df = usage(
        hour("2008-03-02", 3, 23),
        hour("2008-03-03", 9, 0),
        hour("2009-01-01", 1, meter=2),
    )
    date_range = FleetRange(date(2008, 3, 1), date(2008, 3, 2))
    assert collect_sorted_tuples(panels.compute_kpis(usage_df, date_range)) == [
        (1, 1, 3, 0, 3, 0.36, date(2008, 3, 2), 3, 0),
        (2, 0, 0, 0, 0, 0, None, None, 0),
    ]


def test_peak_day_of_export_only_meter_is_a_day_without_readings(usage):
    days = ("2007-12-20", "2008-03-01", "2008-03-02", "2008-03-09")
    kpis_df = panels.compute_kpis(usage(*(hour(day, -1) for day in days)), FleetRange())
    assert collect_sorted_tuples(kpis_df, "peak_day", "peak_day_kwh") == [
        (date(2008, 3, 3), 0)
    ]
