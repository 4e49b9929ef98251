"""Tests for the skew-resistant operators against simple reference implementations."""

import random
from datetime import date, timedelta
from itertools import groupby, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterlab.operators import cadence, demand, events
from meterlab.operators.components import connected_components
from meterlab.operators.date_ranges import RequestRanges
from meterlab.operators.intervals import CHAIN_START, group_overlapping_intervals
from meterlab.operators.joins import (
    MAX_BROADCAST_ROWS_SETTING,
    ROWS_PER_SALT_SETTING,
    lookup,
    salted_join,
)
from meterlab.operators.ranks import describe
from meterlab.operators.runs import find_runs, label_gaps
from meterlab.operators.series import (
    MAX_BLOCK_ROWS_SETTING,
    BlockLayout,
    build_deduplicated_series,
    with_adjacent_timestamps,
)
from meterlab.schema import METER, POWER, SUB_METERS, TS
from meterlab.sources.inputs import read_readings
from tests.builders import at, make_df, readings, make_series, collect_sorted_tuples
from tests.compare import assert_same_rows, run_equivalent_sql


@pytest.fixture(scope="module")
def streaky_rows():
    rng = random.Random(5)
    powers = [
        p
        for _ in range(60)
        for p in [rng.choice([None, 1, 2])] * rng.choice([1, 2, 16, 70])
    ]
    return make_series(
        powers, "2008-03-31 20:00", minutes=[7 * n for n in range(len(powers))]
    )


@pytest.mark.parametrize("minutes", [1440, 60, 1])
def test_find_runs_merges_runs_across_blocks(spark, streaky_rows, minutes):
    series = with_adjacent_timestamps(
        build_deduplicated_series(
            readings(spark, streaky_rows), [POWER], BlockLayout(minutes)
        )
    )
    runs = [list(run) for _, run in groupby(streaky_rows, key=lambda row: row[POWER])]
    expected = [
        (
            run[0][TS],
            run[-1][TS],
            len(run),
            sum(row[POWER] for row in run),
            next_run[0][TS],
        )
        for run, next_run in pairwise([*runs, [{TS: None}]])
        if run[0][POWER] is not None
    ]
    runs_df = find_runs(series, F.col(POWER), {POWER: F.sum})
    assert (
        collect_sorted_tuples(runs_df, "start_ts", "end_ts", "n_rows", POWER, "next_ts")
        == expected
    )


@pytest.mark.parametrize("minutes", [1440, 60, 1])
def test_label_gaps_numbers_rows_in_runs_spanning_blocks(spark, streaky_rows, minutes):
    series = build_deduplicated_series(
        readings(spark, streaky_rows), [POWER], BlockLayout(minutes)
    )
    runs = [
        list(run)
        for _, run in groupby(streaky_rows, key=lambda row: row[POWER] is None)
    ]
    expected = [
        (row[TS], gap_id, row_in_run, len(run), gap_id == len(runs))
        for gap_id, run in enumerate(runs, 1)
        for row_in_run, row in enumerate(run, 1)
    ]
    assert (
        collect_sorted_tuples(
            label_gaps(series), TS, "gap_id", "row_in_run", "run_size", "is_open"
        )
        == expected
    )


def test_time_series_results_are_independent_of_block_size(spark, configure, odd_fleet):
    configure(MAX_BLOCK_ROWS_SETTING, 2)
    raw_df = read_readings(spark, odd_fleet)
    results = {
        "cadence_audit": cadence.cadence_audit(raw_df),
        "rolling_peak_demand": demand.rolling_peak_demand(raw_df),
        "circuit_cycles": events.circuit_cycles(
            build_deduplicated_series(raw_df, SUB_METERS)
        ),
    }
    for name, result_df in results.items():
        assert_same_rows(result_df, run_equivalent_sql(name, odd_fleet))


@pytest.mark.parametrize(
    "layout", [BlockLayout(60), BlockLayout(10), BlockLayout(1), BlockLayout(1, (1,))]
)
def test_peak_demand_handles_blocks_shorter_than_rolling_window(spark, layout):
    rng = random.Random(3)
    start = at("2008-03-31 23:00")
    timestamps = [
        start + timedelta(seconds=10 * step)
        for step in sorted(rng.sample(range(720), 200))
    ]
    power_by_ts = {ts: rng.random() for ts in timestamps}
    monthly_peaks = {}
    for end in timestamps:
        window = [
            kw
            for ts, kw in power_by_ts.items()
            if end - timedelta(minutes=15) < ts <= end
        ]
        month, mean = f"{end:%Y-%m}", sum(window) / len(window)
        if len(window) >= 15 and mean > monthly_peaks.get(month, (0,))[0]:
            monthly_peaks[month] = mean, end

    rows = [
        (meter, ts, kw / n)
        for meter in (1, 2)
        for ts, kw in power_by_ts.items()
        for n in (1, 2)
    ]
    assert collect_sorted_tuples(
        demand.rolling_peak_demand(readings(spark, rows), layout=layout)
    ) == [
        (meter, month, pytest.approx(mean), end)
        for meter in (1, 2)
        for month, (mean, end) in monthly_peaks.items()
    ]


@pytest.mark.parametrize("tolerance", [timedelta(0), timedelta(hours=5)])
def test_overlapping_intervals_are_grouped_across_days(spark, tolerance):
    rng = random.Random(2)
    starts = [
        at("2008-03-01") + timedelta(hours=rng.randrange(1500)) for _ in range(300)
    ]
    intervals = sorted(
        (
            rng.randrange(2),
            start,
            start + timedelta(hours=rng.choice([0, 1, 2, 3, 3, 5, 60])),
        )
        for start in starts
    )
    expected = []
    for _, key_intervals in groupby(intervals, key=lambda interval: interval[0]):
        group_end = group_start = None
        for key, start, end in key_intervals:
            if group_end is None or start > group_end + tolerance:
                group_start = group_end = start
            group_end = max(group_end, end)
            expected.append((key, start, end, group_start))
    intervals_df = make_df(
        spark, "key int, start_ts timestamp_ntz, end_ts timestamp_ntz", intervals
    )
    grouped_df = group_overlapping_intervals(intervals_df, "key", tolerance)
    assert (
        collect_sorted_tuples(grouped_df, "key", "start_ts", "end_ts", CHAIN_START)
        == expected
    )


def test_quartiles_are_exact_for_ties_signs_and_magnitudes(spark):
    rng = random.Random(3)
    groups = {
        1: [1, 2, 3, 10],
        2: [
            rng.choice([0.0, -0.0, 5, rng.gauss(0, 1), rng.gauss(0, 1e-200)])
            for _ in range(500)
        ],
        3: [1e6 + rng.random() for _ in range(101)],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    rows = make_df(spark, "key int, x double", [*rows, (4, None), (5, 7.0)])
    actual = collect_sorted_tuples(describe(rows, ["key"], F.col("x")))
    for row, (key, values) in zip(actual, groups.items()):
        quantiles = np.quantile(values, [0, 0.25, 0.5, 0.75, 1])
        expected = (
            key,
            len(values),
            np.mean(values),
            np.std(values, ddof=1),
            *quantiles,
        )
        assert row == pytest.approx(expected, rel=1e-12, abs=0)
    assert actual[3:] == [(4, 0, *[None] * 7), (5, 1, 7, None, 7, 7, 7, 7, 7)]


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    nodes = random.Random(4).sample(range(-500, 500), 130)
    chain = nodes[:80]
    star = nodes[80:120]
    cycle = nodes[120:]
    edges = [
        *pairwise(chain),
        *((star[0], node) for node in star),
        *pairwise([*cycle, cycle[0]]),
    ]
    expected = [
        (node, min(component))
        for component in (chain, star, cycle)
        for node in sorted(component)[1:]
    ]
    components_df = connected_components(
        make_df(spark, "node bigint, root bigint", edges * 2)
    )
    assert collect_sorted_tuples(components_df) == sorted(expected)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_above_broadcast_threshold_matches_plain_join(spark, configure, how):
    fact_df = make_df(spark, "key int, n int", [(min(n % 9, 3), n) for n in range(200)])
    lookup_df = make_df(
        spark, "key int, name string", [(1, "one"), (3, "hot"), (7, "unused")]
    )
    configure(MAX_BROADCAST_ROWS_SETTING, 2)
    joined_df = lookup(fact_df, lookup_df, ["key"], how, spread_by="n")
    assert_same_rows(joined_df, fact_df.join(lookup_df, "key", how))


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_distributes_hot_key_and_matches_plain_join(spark, configure, how):
    fact_df = make_df(
        spark, "key int, n int", [(min(n % 9, 3) or None, n) for n in range(900)]
    )
    lookup_df = make_df(
        spark, "key int, name string", [(1, "one"), (3, "hot"), (7, "unused")]
    )
    configure(ROWS_PER_SALT_SETTING, 20)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", "false")
    joined_df = salted_join(fact_df, lookup_df, ["key"], how, spread_by=["n"])
    assert_same_rows(joined_df, fact_df.join(lookup_df, "key", how))
    assert (
        max(n for _, n in joined_df.groupBy(F.spark_partition_id()).count().collect())
        < 300
    )


def test_request_ranges_aggregate_each_day_exactly_once(spark):
    rng = random.Random(6)
    days = [date(2006, 11, 1) + timedelta(days=n) for n in range(1300)]
    month_boundaries = [
        day for day in days if day.day == 1 or (day + timedelta(days=1)).day == 1
    ]
    ranges = [
        tuple(rng.choices(rng.choice([days, month_boundaries]), k=2))
        for _ in range(150)
    ]
    requests = [
        (n, 1, start, end, 0.2, 0.1, 6, 22) for n, (start, end) in enumerate(ranges)
    ]
    daily_df = make_df(
        spark, f"{METER} bigint, day date, n int", [(1, d, d.toordinal()) for d in days]
    )
    request_ranges = RequestRanges(make_df(spark, "dashboard_requests", requests))
    totals_df = request_ranges.combine(daily_df, {"n": F.sum})
    expected = [
        sum(range(start.toordinal(), end.toordinal() + 1)) or None
        for start, end in ranges
    ]
    assert collect_sorted_tuples(totals_df, "request_id", "n") == list(
        enumerate(expected)
    )
