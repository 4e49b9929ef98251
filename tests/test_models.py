"""Model tests using held-out data or synthetic homes with known ground truth."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from meterlab.models import (
    appliances,
    baseline,
    forecast,
    heating,
    timers,
    water_heater,
)
from meterlab.operators.series import BlockLayout, build_deduplicated_series
from meterlab.operators.usage import readings_to_usage
from meterlab.plans import modelling
from meterlab.queries.inputs import load_deduplicated_readings, load_deduplicated_usage
from meterlab.schema import (
    METER,
    POWER,
    RAW_TABLE,
    READING_KEY,
    SUB_METERS,
    TS,
    WATER_HEATER,
)
from meterlab.sources.inputs import read_readings, read_table, table_path
from tests.builders import make_df, readings, make_series, collect_sorted_tuples
from tests.compare import assert_same_rows


def reference_unmetered_energy(data_dir):
    readings_pdf = (
        pd.read_parquet(table_path(data_dir, RAW_TABLE)).groupby(READING_KEY).max()
    )
    return (
        readings_pdf[POWER] * 1000 / 60 - sum(readings_pdf[name] for name in SUB_METERS)
    ).dropna()


def rmse(predictions, actuals):
    return np.sqrt(np.mean((predictions - actuals) ** 2))


def zero_sub_meters(n_rows):
    return dict.fromkeys(SUB_METERS, [0.0] * n_rows)


@pytest.mark.parametrize(
    "max_task_values", [10**6, 5], ids=["in tasks", "by aggregates"]
)
def test_baseline_removes_outliers_by_iterative_sigma_clipping(spark, max_task_values):
    rng = random.Random(4)
    typical_powers = [round(rng.uniform(0.2, 0.4), 2) for _ in range(200)]
    powers_by_meter = {
        1: [0.6],
        2: typical_powers,
        3: [*typical_powers, 0.9, -50],
        4: [*typical_powers, *(4.0**n for n in range(13))],
    }
    powers_by_meter[5] = [0.3] * 50 + [7]
    rows = make_series([None, 1.0], meter=6)
    expected = []
    for meter, powers in powers_by_meter.items():
        rows += make_series(powers, meter=meter, **zero_sub_meters(len(powers)))
        inliers = np.array(powers) * 1000 / 60
        n_passes = 0
        while (
            n_passes < 6
            and (
                is_outlier := abs(inliers - inliers.mean()) > 3 * inliers.std() + 1e-9
            ).any()
        ):
            inliers = inliers[~is_outlier]
            n_passes = n_passes + 1
        summary = (inliers.mean(), inliers.min(), inliers.max())
        expected.append((meter, len(powers), len(inliers), n_passes, *summary))
    assert [row[3] for row in expected] == [0, 0, 2, 6, 1]

    actual_df = baseline.estimate_unmetered_baseline(
        readings(spark, rows), 3, 6, max_task_values
    )
    assert collect_sorted_tuples(actual_df) == [
        pytest.approx(row, rel=1e-9) for row in expected
    ]


def test_forecast_outperforms_previous_day_baseline(spark, warehouse, sample_data):
    forecast_pdf = modelling.run_forecast(
        load_deduplicated_usage(spark, sample_data("sf0.01")), warehouse
    ).toPandas()
    assert (
        np.isfinite(forecast_pdf["forecast_kw"]).all()
        and forecast_pdf["hour_ts"].min().year == 2010
    )
    forecast_pdf = forecast_pdf.dropna()
    errors = [
        rmse(forecast_pdf[column], forecast_pdf["actual_kw"])
        for column in ("forecast_kw", "baseline_kw")
    ]
    assert errors[0] < 0.9 * errors[1]
    assert collect_sorted_tuples(warehouse.read("forecast_errors")) == [
        pytest.approx((len(forecast_pdf), *errors))
    ]


def test_forecast_has_no_same_day_leakage(spark):
    rng = random.Random(1)
    powers = [rng.uniform(0, 3) for _ in range(24 * 6)]

    def build_forecast(last_day_powers):
        rows = make_series(
            powers + last_day_powers,
            "2009-12-27",
            minutes=[60 * n for n in range(24 * 7)],
        )
        return forecast.forecast_hourly_load(
            readings_to_usage(readings(spark, rows))
        ).drop("actual_kw")

    low_load_df = build_forecast([0.1] * 24)
    assert_same_rows(low_load_df, build_forecast([9.0] * 24))
    assert [
        kw for _, kw in collect_sorted_tuples(low_load_df, "hour_ts", "baseline_kw")
    ] == pytest.approx(powers[-48:])


def test_heater_estimate_outperforms_mean_baseline(spark, warehouse, sample_data):
    source_df = load_deduplicated_readings(
        spark, sample_data("sf0.01"), water_heater.INPUT_MEASURES
    )
    estimates_pdf = modelling.run_water_heater_estimate(source_df, warehouse).toPandas()
    assert (estimates_pdf["estimated_wh"] >= 0).all()
    [(_, model_rmse, baseline_rmse)] = collect_sorted_tuples(
        warehouse.read("water_heater_errors")
    )
    assert model_rmse == pytest.approx(
        rmse(estimates_pdf["estimated_wh"], estimates_pdf["actual_wh"])
    )
    assert model_rmse < 0.8 * baseline_rmse


def test_heater_estimate_does_not_use_sub_meter_at_inference(spark, sample_data):
    source_df = load_deduplicated_readings(
        spark, sample_data("sf0.001"), water_heater.INPUT_MEASURES
    )
    masked_df = source_df.withColumn(
        WATER_HEATER, F.when(F.year(TS) < 2010, F.col(WATER_HEATER))
    )
    estimates = [
        water_heater.estimate_water_heater(df) for df in (source_df, masked_df)
    ]
    assert_same_rows(*(df.drop("actual_wh") for df in estimates))


def test_classifier_detects_electric_heating_in_held_out_homes(
    spark, warehouse, sample_data
):
    data_dir = sample_data("sf0.01")
    raw_df = read_readings(spark, data_dir)
    meters_df = read_table(spark, data_dir, "meters")
    homes_pdf = modelling.run_heating_classifier(
        raw_df, meters_df, warehouse
    ).toPandas()
    scores = homes_pdf["score"]
    labels = homes_pdf[heating.LABEL]
    assert scores.between(0, 1).all() and labels.isna().any()
    pos_scores, neg_scores = (
        scores[labels == label].to_numpy() for label in (True, False)
    )
    auc = np.mean(
        (pos_scores[:, None] > neg_scores) + 0.5 * (pos_scores[:, None] == neg_scores)
    )
    assert auc > 0.8
    assert warehouse.read("heating_quality").first().auc == pytest.approx(auc)


def test_heating_score_has_no_label_leakage(spark, odd_fleet):
    def score_first_home(label):
        other_meters = [
            (meter, 1, "flat", meter % 2 == 0)
            for meter in (*range(2, 9), 21, 22, 102, 103)
        ]
        meters_df = make_df(spark, "meters", [(1, 1, "flat", label), *other_meters])
        return collect_sorted_tuples(
            heating.classify_heating(read_readings(spark, odd_fleet), meters_df)
        )[0][2]

    assert score_first_home(True) == pytest.approx(score_first_home(False))


def test_disaggregation_recovers_synthetic_appliances_and_energy(spark):
    def make_day_readings(meter, base_kw, kettle_hours):
        fridge_kw = [0.18 * (minute % 60 >= 40) for minute in range(1440)]
        kettle_kw = [
            2.4 * (m // 60 in kettle_hours and m % 60 < 3) for m in range(1440)
        ]
        powers = [base_kw + sum(loads) for loads in zip(fridge_kw, kettle_kw)]
        return make_series(powers, "2008-03-03", meter, **zero_sub_meters(1440))

    series = build_deduplicated_series(
        readings(
            spark, make_day_readings(1, 0.1, (7, 16)) + make_day_readings(2, 0.3, ())
        )
    )
    split_df = appliances.split_unmetered_load(series, n_patterns=2)
    assert collect_sorted_tuples(
        split_df, METER, "pattern", "n_activations", "kwh"
    ) == [
        (1, "background", None, pytest.approx(2.4)),
        (1, "pattern_1", 24, pytest.approx(1.44)),
        (1, "pattern_2", 2, pytest.approx(0.24)),
        (2, "background", None, pytest.approx(7.2)),
        (2, "pattern_1", 24, pytest.approx(1.44)),
    ]


def test_disaggregation_is_independent_of_block_size(spark):
    rng = random.Random(5)
    powers = [
        0.1 + 0.5 * (600 <= m < 800) + 2.4 * (rng.random() < 0.02) for m in range(2000)
    ]
    raw_df = readings(spark, make_series(powers, "2008-03-03", **zero_sub_meters(2000)))
    daily_block_df, *smaller_block_dfs = (
        appliances.split_unmetered_load(
            build_deduplicated_series(raw_df, layout=layout)
        )
        for layout in (BlockLayout(), BlockLayout(60), BlockLayout(1))
    )
    for split_df in smaller_block_dfs:
        assert_same_rows(split_df, daily_block_df)


@pytest.mark.parametrize("hours", [(7,), (7, 12, 18)])
def test_disaggregation_handles_fewer_activations_than_patterns(spark, hours):
    powers = [
        0.1 + 2.4 * (minute // 60 in hours and minute % 60 < 3)
        for minute in range(1440)
    ]
    series = build_deduplicated_series(
        readings(spark, make_series(powers, "2008-03-03", **zero_sub_meters(1440)))
    )
    patterns_df = appliances.split_unmetered_load(series).where(
        "pattern <> 'background'"
    )
    assert patterns_df.agg(F.sum("kwh")).first()[0] == pytest.approx(0.12 * len(hours))


def minutes_since_night_start(start_time):
    hour, minute = map(int, start_time.split(":"))
    return (hour - 22) % 24 * 60 + minute


def test_staggered_timers_approximately_flatten_overnight_load(spark):
    rng, n_homes = random.Random(3), 300
    base_kw = [0.9 if hour in (22, 23) else 0.3 for hour in range(24)]
    rows = []
    for meter in range(n_homes):
        active_hours = rng.sample(range(6, 22), rng.randint(1, 4))
        heater_wh = [20.0 * (hour in active_hours) for hour in range(24)]
        powers = [kw + wh * 0.06 for kw, wh in zip(base_kw, heater_wh)]
        rows += make_series(
            powers, "2008-03-03", meter, range(0, 1440, 60), sub_metering_3=heater_wh
        )
    meters_df = make_df(spark, "meters", [(meter, 1) for meter in range(n_homes)])
    schedule = timers.stagger_timers(readings(spark, rows), meters_df).collect()

    load = np.repeat(np.roll(base_kw, 2)[:8], 60) * n_homes
    for home in schedule:
        start = minutes_since_night_start(home.start_time)
        assert home.heater_kw == pytest.approx(1.2) and home.run_minutes in (
            30,
            60,
            90,
            120,
        )
        load[start : start + home.run_minutes] += home.heater_kw
    assert len(schedule) == n_homes
    assert load.max() <= 1.02 * max(base_kw) * n_homes
    assert load[120:].max() <= 1.15 * load[120:].mean()


def test_run_exceeding_night_window_reports_unplaced_minutes(spark):
    rows = make_series(
        [1.5] * 24, minutes=range(0, 1440, 60), sub_metering_3=[20.0] * 24
    )
    meters_df = make_df(spark, "meters", [(1, 1)])
    schedule_df = timers.stagger_timers(readings(spark, rows), meters_df, share=0.75)
    assert collect_sorted_tuples(schedule_df, "run_minutes", "unplaced_minutes") == [
        (480, 240)
    ]
