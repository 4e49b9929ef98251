"""Tests for deduplication and gap filling against known results and a row-by-row reference."""

from collections import defaultdict

import pytest

from meterlab.functions.calendar import Period
from meterlab.operators.cleaning import clean_period, clean_readings
from meterlab.operators.series import MAX_BLOCK_ROWS_SETTING, BlockLayout, choose_layout
from meterlab.schema import (
    KITCHEN,
    LAUNDRY,
    MEASURES,
    METER,
    POWER,
    RAW_TABLE,
    READING_KEY,
    TS,
    VOLTAGE,
    WATER_HEATER,
)
from tests.builders import (
    make_arrow_table,
    readings,
    make_series,
    collect_sorted_tuples,
)
from tests.compare import assert_same_rows
from tests.odd_fleet import random_readings

_ = None

POWER_CASES = {
    "inside a series": ([1, _, _, 4], None, [1, 2, 3, 4]),
    "of exactly the limit": ([0, *[_] * 15, 16], None, list(range(17))),
    "one over the limit": ([0, *[_] * 16, 17], None, [0, *[_] * 16, 17]),
    "at the start": ([_, _, 3], None, [_, _, 3]),
    "short, at the end": ([3, _, _], None, [3, 3, 3]),
    "long, at the end": ([3, *[_] * 16], None, [3, *[_] * 16]),
    "unevenly spaced": ([0, _, 8], [0, 1, 4], [0, 2, 8]),
    "between absent days": ([0, _, 2], [0, 7200, 14400], [0, 1, 2]),
    "with nothing around it": ([_, _, _], None, [_, _, _]),
}


def reference_clean_readings(rows, measures=MEASURES, max_gap=15):
    """Deduplicate readings and fill gaps in plain Python, one meter at a time."""
    rows_by_meter = defaultdict(lambda: defaultdict(list))
    for row in rows:
        rows_by_meter[row[METER]][row[TS]].append(row)
    for meter, rows_by_ts in rows_by_meter.items():
        timestamps = sorted(rows_by_ts)
        observed = {
            name: {
                index: max(values)
                for index, ts in enumerate(timestamps)
                if (
                    values := [
                        row[name] for row in rows_by_ts[ts] if row[name] is not None
                    ]
                )
            }
            for name in measures
        }
        for index, ts in enumerate(timestamps):
            gap_start = max((i for i in observed[POWER] if i <= index), default=-1)
            gap_end = min(
                (i for i in observed[POWER] if i >= index), default=len(timestamps)
            )
            gap_size = gap_end - gap_start - 1
            clean_row = {METER: meter, TS: ts}
            for name, values in observed.items():
                clean_row[name] = values.get(index)
                prev_index = max(
                    (i for i in values if index - max_gap <= i < index), default=None
                )
                next_index = min((i for i in values if i > index), default=None)
                if (
                    0 < gap_size <= max_gap
                    and index not in values
                    and prev_index is not None
                ):
                    clean_row[name] = values[prev_index]
                    if next_index is not None:
                        weight = (ts - timestamps[prev_index]) / (
                            timestamps[next_index] - timestamps[prev_index]
                        )
                        clean_row[name] += (
                            values[next_index] - values[prev_index]
                        ) * weight
            yield clean_row


@pytest.fixture(
    scope="module",
    params=["2008-03-03 12:00", "2008-03-31 23:58"],
    ids=["noon", "midnight"],
)
def filled_powers(request, spark):
    rows = [
        row
        for meter, (powers, minutes, _expected) in enumerate(POWER_CASES.values())
        for row in make_series(powers, request.param, meter, minutes)
    ]
    powers_by_case = defaultdict(list)
    clean_df = clean_readings(readings(spark, rows), [POWER])
    for meter, _ts, power in collect_sorted_tuples(clean_df, METER, TS, POWER):
        powers_by_case[list(POWER_CASES)[meter]].append(power)
    return powers_by_case


@pytest.mark.parametrize("case", POWER_CASES)
def test_power_gap_filling(filled_powers, case):
    assert filled_powers[case] == pytest.approx(POWER_CASES[case][2])


def test_other_measures_are_filled_only_in_power_gaps_within_lookback_limit(spark):
    long_gap_rows = make_series(
        [_ if index in (3, 18) else 1 for index in range(22)],
        meter=3,
        voltage=[200, *[_] * 20, 221],
    )
    rows = make_series([1, 2, 3], meter=1, voltage=[230, _, 240])
    rows += make_series([1, _, 3], meter=2, voltage=[230, 250, 240]) + long_gap_rows
    clean_df = clean_readings(readings(spark, rows), [POWER, VOLTAGE])
    voltages = [
        voltage
        for *_key, voltage in collect_sorted_tuples(clean_df, METER, TS, VOLTAGE)
    ]
    assert voltages == [230, _, 240, 230, 250, 240, 200, _, _, 203, *[_] * 17, 221]


def test_duplicates_are_merged_per_measure_before_deriving_energy(spark):
    circuits = {KITCHEN: [1, _, 0], LAUNDRY: [_, 2, 1], WATER_HEATER: [17, _, _]}
    rows = make_series([1.2, _, 1.8], minutes=[0, 0, 0], **circuits)
    columns = (POWER, "total_wh", "submeter_sum_wh", "unmetered_wh", "was_filled")
    assert collect_sorted_tuples(clean_readings(readings(spark, rows)), *columns) == [
        (1.8, 30, 20, 10, False)
    ]


@pytest.mark.parametrize(
    ("seed", "layout", "measures", "max_gap"),
    [
        (11, BlockLayout(), MEASURES, 15),
        (12, BlockLayout(60), MEASURES, 15),
        (13, BlockLayout(1, merge_first=True), MEASURES, 15),
        (14, BlockLayout(60), MEASURES, 2),
        (15, BlockLayout(60, merge_first=True), [POWER], 15),
        (17, BlockLayout(60, dense_meters=(1, 2, 3)), MEASURES, 15),
    ],
)
def test_clean_readings_matches_reference_for_each_layout(
    spark, seed, layout, measures, max_gap
):
    rows = random_readings(seed, meters=25)
    clean_df = clean_readings(readings(spark, rows), measures, max_gap, layout)
    expected = make_arrow_table(
        RAW_TABLE, reference_clean_readings(rows, measures, max_gap)
    )
    columns = [*READING_KEY, *measures]
    assert_same_rows(clean_df.select(columns), expected.select(columns))


@pytest.mark.parametrize(
    "period", [Period.year(2008), Period.month("2008-03"), Period.month("2007-12")]
)
def test_clean_period_matches_full_history_cleaning(spark, period):
    rows = random_readings(seed=16, meters=25)
    expected = [
        row
        for row in reference_clean_readings(rows)
        if period.start <= row[TS] < period.end
    ]
    clean_df = clean_period(readings(spark, rows), period).select(
        *READING_KEY, *MEASURES
    )
    assert_same_rows(clean_df, make_arrow_table(RAW_TABLE, expected))


def test_clean_readings_requires_power_measure(spark):
    with pytest.raises(ValueError, match=POWER):
        clean_readings(readings(spark, make_series([1])), [VOLTAGE])


@pytest.mark.parametrize(
    ("minutes", "expected"),
    [
        ([n * 60 for n in range(300)], BlockLayout()),
        (list(range(300)), BlockLayout(60, dense_meters=(1,))),
        ([n / 10 for n in range(300)], BlockLayout(1, dense_meters=(1,))),
        ([n % 3 for n in range(300)], BlockLayout(merge_first=True)),
    ],
    ids=["sparse", "crowded day", "crowded hour", "flood of copies"],
)
def test_choose_layout_keeps_blocks_within_row_limit(
    spark, configure, minutes, expected
):
    configure(MAX_BLOCK_ROWS_SETTING, 100)
    rows = make_series([1] * 300, minutes=minutes) + make_series([1] * 90, meter=2)
    assert choose_layout(readings(spark, rows)) == expected
