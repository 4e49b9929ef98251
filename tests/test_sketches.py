"""Test that approximate queries match exact results within their error bounds."""

import math

import numpy as np
import pandas as pd
import pytest

from meterlab.queries import network
from meterlab.schema import METER, POWER, RAW_TABLE, READING_KEY, SUB_METERS, TS
from meterlab.sources.inputs import table_path


@pytest.fixture(scope="module", params=["sample", "odd"])
def data(request, sample_data, odd_fleet):
    data_dir = odd_fleet if request.param == "odd" else sample_data("sf0.01")
    pdf = pd.read_parquet(table_path(data_dir, RAW_TABLE)).dropna(subset=POWER)
    return data_dir, pdf.assign(day=np.datetime_as_string(pdf[TS].to_numpy(), unit="D"))


def group_by_period(pdf, *prefix_lengths):
    groups = [
        group
        for length in prefix_lengths
        for group in pdf.groupby(pdf["day"].str[:length])
    ]
    return {"all": pdf, **dict(groups)}


def assert_near_rank(estimate, values, quantile, rank_error):
    sorted_values, n = np.sort(values), len(values)
    min_rank = max(math.floor((quantile - rank_error) * n), 1)
    max_rank = min(math.ceil((quantile + rank_error) * n) + 1, n)
    assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_quartile_rank_error_is_within_half_a_percent(spark, data):
    data_dir, pdf = data
    unmetered_wh = (
        pdf[POWER] * 1000 / 60 - sum(pdf[name] for name in SUB_METERS)
    ).dropna()
    wh_by_meter = {None: unmetered_wh, **dict(list(unmetered_wh.groupby(pdf[METER])))}
    actual = network.approx_unmetered_quartiles(spark, data_dir).collect()
    assert {row.meter_id: row.n for row in actual} == {
        key: len(v) for key, v in wh_by_meter.items()
    }
    for row in actual:
        assert row.is_fleet == (row.meter_id is None)
        for quantile, estimate in {0.25: row.p25, 0.5: row.p50, 0.75: row.p75}.items():
            assert_near_rank(estimate, wh_by_meter[row.meter_id], quantile, 0.005)


def test_load_duration_rank_error_is_within_one_percent(spark, data):
    data_dir, pdf = data
    readings_by_period = group_by_period(pdf, len("YYYY"), len("YYYY-MM"))
    actual = network.approx_load_duration(spark, data_dir).collect()
    assert len(actual) == 7 * len(readings_by_period)
    for row in actual:
        assert row.n == len(readings_by_period[row.period])
        assert_near_rank(
            row.kw, readings_by_period[row.period][POWER], row.percentile / 100, 0.01
        )


def test_distinct_counts_are_within_five_percent(spark, data):
    data_dir, pdf = data
    readings_by_period = group_by_period(pdf, len("YYYY-MM"), len("YYYY-MM-DD"))
    actual = network.approx_reporting_coverage(spark, data_dir).collect()
    assert {row.period: row.n_rows for row in actual} == {
        key: len(v) for key, v in readings_by_period.items()
    }
    for row in actual:
        keys = readings_by_period[row.period][READING_KEY]
        assert row.n_meters == pytest.approx(keys[METER].nunique(), rel=0.05, abs=2)
        assert row.n_readings == pytest.approx(
            len(keys.drop_duplicates()), rel=0.05, abs=2
        )
