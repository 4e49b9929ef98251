"""Synthetic test data for a small fleet of meters with frequent edge cases.

Series span day, month and year boundaries, a leap day and both DST transitions. They include gaps
around the fill limit, nulls in individual measures, duplicates, invalid values and exact ties.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from meterlab.schema import MEASURES, METER, POWER, RAW_TABLE, SUB_METERS, TS, VOLTAGE
from tests.builders import HEADER, make_arrow_table, at

ALWAYS_NULL = 101
ALWAYS_ZERO = 102
EXPORTING = 103
NO_SUB_METERS = 104
SINGLE_ROW = 105

_SEGMENT_STARTS = (
    "2006-12-31 23:20",
    "2007-03-30 05:30",
    "2007-12-31 23:50",
    "2008-02-29 23:45",
    "2008-03-07 21:40",
    "2008-03-30 01:45",
    "2008-03-31 23:52",
    "2008-10-26 01:50",
    "2008-12-31 23:55",
    "2010-01-01 23:30",
)


def random_readings(seed: int, meters: int = 8) -> list[dict]:
    """Generate shuffled raw readings for ``meters`` regular meters and five edge-case meters."""
    rng = random.Random(seed)
    rows = [
        row
        for meter in range(1, meters + 1)
        for row in _random_meter_series(rng, meter)
    ]
    rows += [
        row | dict.fromkeys(MEASURES) for row in _random_meter_series(rng, ALWAYS_NULL)
    ]
    rows += [
        row | dict.fromkeys(MEASURES, 0.0)
        for row in _random_meter_series(rng, ALWAYS_ZERO)
    ]
    rows += [row | {POWER: -0.6} for row in _random_meter_series(rng, EXPORTING)]
    rows += [
        row | dict.fromkeys(SUB_METERS)
        for row in _random_meter_series(rng, NO_SUB_METERS)
    ]
    rows += _random_meter_series(rng, SINGLE_ROW)[:1]
    rng.shuffle(rows)
    return rows


def random_updates(seed: int, readings: list[dict], n_targets: int) -> list[dict]:
    """Generate corrections, withdrawals and late readings, with ties, conflicts and duplicates."""
    rng = random.Random(seed)
    update_ids = iter(rng.sample(range(10 * n_targets), 3 * n_targets))
    updates = []
    for target in rng.sample(readings, n_targets):
        offset = rng.choice(
            [timedelta(0)] * 3 + [timedelta(seconds=7), timedelta(days=45)]
        )
        reading_ts = target[TS] + offset
        for _ in range(rng.choice([1, 1, 2, 3])):
            delay = timedelta(seconds=rng.choice([-5, 0, 900, 900.5, 3e6]))
            metadata = {
                "update_id": next(update_ids),
                "received_ts": reading_ts + delay,
                "withdrawn": rng.random() < 0.3,
            }
            values = (
                dict.fromkeys(MEASURES) if rng.random() < 0.3 else _random_measures(rng)
            )
            updates.append({METER: target[METER], TS: reading_ts, **metadata, **values})
    return updates + rng.sample(updates, n_targets // 5)


def write_edge_case_fleet(output_dir: Path, seed: int = 1) -> None:
    """Write the input tables to ``output_dir`` as Parquet files."""
    rng = random.Random(seed)
    readings = random_readings(seed)
    readings += [
        row for meter in (21, 22, 23) for row in _random_hourly_series(rng, meter)
    ]
    meters = sorted({row[METER] for row in readings}) + [999]
    dates = [
        None,
        date(1999, 1, 1),
        date(2008, 1, 1),
        date(2008, 3, 1),
        date(2031, 7, 9),
    ]
    dates += [at(start).date() for start in _SEGMENT_STARTS]
    months = [None, "2008-03", " 2008-03 ", "2007-12", "1999-01"]
    months += ["2008-13", "", "2008-03\n", "２００８-03"]
    tables = {
        RAW_TABLE: readings,
        "reading_updates": random_updates(seed, readings, 40),
        "meter_file_lines": _random_raw_files(rng),
        "meters": [
            (
                meter,
                rng.choice([1, 1, 1, 2, None]),
                rng.choice(["flat", " Flat ", "", None]),
                None,
            )
            for meter in meters[1:]
        ],
        "tariffs": [
            (1, "Day and night", 0.20, 0.12, 6, 22),
            (2, None, 0.20, 0.12, 6, 22),
            (3, "Flat", 0.18, 0.18, 0, 24),
            (4, "Inverted", 0.11, 0.19, 22, 6),
        ],
        "tariff_switches": [
            (
                switch_id,
                rng.choice(meters),
                rng.choice(dates[1:]),
                rng.choice([1, 3, 4, 77, None]),
            )
            for switch_id in rng.sample(range(500), 60)
        ],
        "dashboard_requests": [
            (n, rng.choice(meters), *rng.choices(dates, k=2))
            + (0.3, n % 2 / 10, *rng.choices(range(24), k=2))
            for n in range(150)
        ],
        "report_requests": [
            (n, rng.choice(meters), rng.choice(months)) for n in range(60)
        ],
    }
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), output_dir / f"{name}.parquet")


def _random_measures(rng: random.Random) -> dict:
    values = {name: round(rng.uniform(0, 9), 3) for name in MEASURES}
    values[POWER] = rng.choice([round(rng.uniform(-0.2, 5), 3)] * 3 + [0.03, 1.2])
    normal_voltage = round(rng.uniform(225, 245), 2)
    values[VOLTAGE] = rng.choice(
        [199.9, 185.0, 200.0, 260.0, 260.1] + [normal_voltage] * 5
    )
    watt_hours = [-1.0, 0.0, 0.0, 4.0] + [5.0, 17.0, 18.0] * 4
    return values | {name: rng.choice(watt_hours) for name in SUB_METERS}


def _random_timestamps(rng: random.Random) -> list[datetime]:
    timestamps = []
    for start in sorted(rng.sample(_SEGMENT_STARTS, rng.randint(4, 8))):
        step_seconds = rng.choice(
            [[60], [60] * 12 + [0.25, 31, 61, 5400, 5401], [3600, 30_000]]
        )
        ts = max([at(start), *timestamps[-1:]])
        for _ in range(rng.choice([1, 3, 20, 45, 70])):
            ts += timedelta(seconds=rng.choice(step_seconds))
            timestamps.append(ts)
    return timestamps


def _random_meter_series(rng: random.Random, meter: int) -> list[dict]:
    rows = [
        {METER: meter, TS: ts, **_random_measures(rng)}
        for ts in _random_timestamps(rng)
    ]
    for _ in range(len(rows) // 15):
        gap_size = rng.choice([1, 1, 2, 3, 7, 14, 15, 16, 17, 40])
        gap_start = rng.choice(
            [0, len(rows) - gap_size, *rng.choices(range(len(rows)), k=8)]
        )
        non_power_cols = MEASURES[1:]
        null_cols = rng.choice(
            [
                MEASURES,
                [POWER],
                rng.sample(non_power_cols, 2),
                rng.sample(non_power_cols, 3),
            ]
        )
        for row in rows[max(gap_start, 0) : gap_start + gap_size]:
            row.update(dict.fromkeys(null_cols))
    variants = [
        lambda: {},
        lambda: dict.fromkeys(MEASURES),
        lambda: _random_measures(rng) | {POWER: None},
    ]
    duplicates = [
        row | rng.choice(variants)() for row in rng.choices(rows, k=len(rows) // 12)
    ]
    return (
        rows + duplicates + [row | _random_measures(rng) for row in rng.sample(rows, 2)]
    )


def _random_hourly_series(rng: random.Random, meter: int) -> list[dict]:
    """Generate five weeks of hourly readings with a few missing hours and a one-day usage spike."""
    rows = []
    for hour in range(35 * 24):
        if rng.random() > 0.005:
            ts = at("2008-02-10") + timedelta(hours=hour)
            rows.append({METER: meter, TS: ts, **_random_measures(rng)})
            rows[-1][POWER] += 6 * (hour // 24 == 20)
    return rows


def _random_raw_files(rng: random.Random) -> list[tuple]:
    """Generate lines for valid files in several dialects, one duplicate and malformed files."""
    malformed_lines = [
        "31/2/2008;10:00:00;1;1;1;1;1;1;1",
        "1/2/2008;10:00:00;1,5;1;1;1;1;1;1",
    ]
    malformed_lines += ["¤~#", HEADER]
    files = []
    for meter in range(1, 9):
        columns = rng.sample(HEADER.split(";"), 9)
        lines = ["\N{BYTE ORDER MARK}" + ";".join(columns).upper() + "\r"]
        for row in _random_meter_series(rng, meter):
            fields = {
                name: rng.choice(["?", "NaN", ""]) if value is None else f" {value}"
                for name, value in row.items()
            }
            fields["date"] = f"{row[TS].day}/{row[TS]:%m/%Y}"
            fields["time"] = f"{row[TS]:%H:%M}:{row[TS].second}"
            lines.append(";".join(fields[name.lower()] for name in columns))
        midpoint = len(lines) // 2
        files += [
            (meter, lines[:midpoint] + [" \r"]),
            (meter, lines[:1] + lines[midpoint:]),
        ]
    files += [files[0], (1, [HEADER]), (2, files[2][1][1:])]
    files += [
        (3, [HEADER, "1/2/2008;09:59:00;1;1;1;1;1;1;1", line])
        for line in malformed_lines
    ]
    return [
        (file_id, line_no, meter, text)
        for file_id, (meter, lines) in enumerate(files)
        for line_no, text in enumerate(lines, 1)
    ]
