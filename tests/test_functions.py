import math

import pytest
from pyspark.sql import functions as F

from meterlab.functions import calendar
from meterlab.functions.aggregates import argmax, percent, total
from meterlab.functions.energy import all_rules
from meterlab.functions.rounding import round_half_away, round_half_even
from meterlab.functions.sql import register_sql_functions
from meterlab.functions.tariffs import STANDARD_TARIFF, Tariff
from tests.builders import at, make_df, readings, make_series


def evaluate(spark, data_type, inputs, expression):
    df = make_df(spark, f"x {data_type}", [(value,) for value in inputs])
    return [value for (value,) in df.select(expression).collect()]


def test_rounding_treats_near_half_values_as_ties(spark):
    values = [0.25, 0.35, 0.25 + 5e-10, 0.35 - 5e-10, 0.25 + 1e-8, -0.25, -0.01, None]
    half_even = evaluate(spark, "double", values, round_half_even(F.col("x"), 1))
    half_away = evaluate(spark, "double", values, round_half_away(F.col("x"), 1))
    assert half_even == [0.2, 0.4, 0.2, 0.4, 0.3, -0.2, 0.0, None]
    assert half_away == [0.3, 0.4, 0.3, 0.4, 0.3, -0.3, 0.0, None]
    assert math.copysign(1, half_even[6]) == math.copysign(1, half_away[6]) == 1


def test_peak_hours_include_start_and_exclude_end(spark):
    hours = [5, 6, 21, 22]
    assert evaluate(spark, "int", hours, STANDARD_TARIFF.is_peak("x")) == [
        False,
        True,
        True,
        False,
    ]
    assert evaluate(spark, "int", hours, STANDARD_TARIFF.rate("x")) == [
        0.12,
        0.20,
        0.20,
        0.12,
    ]


def test_peak_hours_do_not_wrap_past_midnight(spark):
    overnight_tariff = Tariff(peak_start=22, peak_end=6)
    assert not any(evaluate(spark, "int", range(24), overnight_tariff.is_peak("x")))


def test_day_type_classifies_saturday_and_sunday_as_weekend(spark):
    days = [
        at(day)
        for day in ("2008-02-29 23:59", "2008-03-01", "2008-03-02", "2008-03-03")
    ]
    day_types = evaluate(spark, "timestamp_ntz", days, calendar.day_type("x"))
    assert day_types == ["weekday", "weekend", "weekend", "weekday"]


def test_timestamp_arithmetic_ignores_session_timezone_dst_gap(spark):
    timestamps = [
        at("2008-03-30 01:30"),
        at("2008-03-30 02:30"),
        at("2008-03-30 03:30:00.25"),
    ]
    elapsed = calendar.seconds_between(calendar.wall_clock(timestamps[0]), F.col("x"))
    slots = evaluate(spark, "timestamp_ntz", timestamps, calendar.time_slot("x", 60))
    assert evaluate(spark, "timestamp_ntz", timestamps, elapsed) == [0, 3600, 7200.25]
    assert [slot - slots[0] for slot in slots] == [0, 1, 2]


def test_strftime_formats_wall_clock_times(spark):
    register_sql_functions(spark)
    formatted = F.expr("strftime('%Y-%m-%d %H:%M:%S, day %w', x)")
    labels = evaluate(
        spark, "timestamp_ntz", [at("2008-03-30 02:05:09"), None], formatted
    )
    assert labels == ["2008-03-30 02:05:09, day 0", None]


@pytest.mark.parametrize(
    "text", ["", "2008-3", "2008-13", "2008–03", "2008-03\n", "２００８-03"]
)
def test_parse_month_rejects_malformed_input(text):
    with pytest.raises(ValueError, match="YYYY-MM"):
        calendar.parse_month(text)


def test_argmax_compares_at_nine_decimals_and_breaks_ties_by_lowest_label(spark):
    df = make_df(
        spark, "label int, x double", [(3, 0.1 + 0.2), (2, 0.3), (1, None), (0, 0.29)]
    )
    assert df.agg(argmax(F.col("x"), "label")["label"]).first()[0] == 2


def test_all_null_input_gives_zero_total_and_null_percent(spark):
    df = make_df(spark, "x double", [(None,)])
    assert tuple(df.agg(total("x"), percent(F.lit(1), total("x"))).first()) == (0, None)


def test_validation_rules_allow_boundary_values_and_nulls(spark):
    rows = make_series(
        [0.0, -0.1, None, 0.06, 0.06],
        voltage=[199.9, 200, 260, 260.1, None],
        sub_metering_1=[None, None, None, 1, 1],
        sub_metering_2=[-1, 0, None, 0, 0],
        sub_metering_3=[0, 0, None, 0, 1],
    )
    violation_counts = (
        readings(spark, rows).agg(*map(F.count, all_rules().values())).first()
    )
    assert tuple(violation_counts) == (2, 1, 1, 1)
