"""Test parsing and validation of input text files. The malformed lines are synthetic test data."""

import gzip
from pathlib import Path

import pytest

from meterlab.runtime import get_checkpoint_dir
from meterlab.schema import METER, POWER, TS, VOLTAGE
from meterlab.sources import text_files
from tests.builders import HEADER, at, make_file_lines, make_df, collect_sorted_tuples

VALID_LINE = "1/2/2008;00:00:00;2.400;0.300;238.000;10.000;2.000;1.000;19.000"
INVALID_NUMBERS = (
    "1,5",
    "231V",
    "1e999",
    "Infinity",
    "nan",
    "1d",
    "0x1p3",
    "−1",
    "１",
    ".",
    "1\t",
)

EXPECTED_REJECT_REASONS = {
    VALID_LINE: None,
    " 01/02/2008 ; 7:5:3 ;?;NaN;;-1;+.5;5.;1E-3\r": None,
    "29/2/2008;23:59:59;1;1;1;1;1;1;1": None,
    "30/3/2008;02:30:00;1;1;1;1;1;1;1": None,
    " \r": None,
    VALID_LINE + ";": "field_count",
    "1/2/2008;00:00:00;1": "field_count",
    "~" * 20_000: "field_count",
    ";;;;;;;;": "timestamp",
    HEADER: "timestamp",
    "29/2/2007;00:00:00;x;1;1;1;1;1;1": "timestamp",
    "1/13/2008;00:00:00;1;1;1;1;1;1;1": "timestamp",
    "1/2/08;00:00:00;1;1;1;1;1;1;1": "timestamp",
    "1/2/0000;00:00:00;1;1;1;1;1;1;1": "timestamp",
    "2008-02-01;00:00:00;1;1;1;1;1;1;1": "timestamp",
    "1/2/2008;24:00:00;1;1;1;1;1;1;1": "timestamp",
    "1/2/2008;23:59:60;1;1;1;1;1;1;1": "timestamp",
    "1/2/2008;23:59;1;1;1;1;1;1;1": "timestamp",
    **{
        f"1/2/2008;00:00:00;1;1;{number};1;1;1;1": "number"
        for number in INVALID_NUMBERS
    },
}


@pytest.fixture(scope="module")
def reasons(spark):
    validated_df = text_files.parse_and_validate_lines(
        make_file_lines(spark, {1: [HEADER, *EXPECTED_REJECT_REASONS]})
    )
    return dict(
        collect_sorted_tuples(
            text_files.rejected_lines(validated_df), "line_text", "reason"
        )
    )


@pytest.mark.parametrize("line", EXPECTED_REJECT_REASONS, ids=lambda line: line[:40])
def test_line_has_expected_reject_reason(reasons, line):
    assert reasons.get(line) == EXPECTED_REJECT_REASONS[line]


def test_file_with_invalid_or_missing_header_reports_only_header_error(spark):
    duplicate_col_header = HEADER.replace("Voltage", "Time")
    missing_col_header = HEADER.rpartition(";")[0]
    headers = [duplicate_col_header, HEADER + ";Extra", missing_col_header, VALID_LINE]
    lines_df = make_file_lines(
        spark, {n: [header, "junk", VALID_LINE] for n, header in enumerate(headers)}
    )
    lines_df = lines_df.union(
        make_df(spark, "meter_file_lines", [(4, 2, 1, VALID_LINE)])
    )
    expected = [(n, 1, "header", text) for n, text in enumerate([*headers, None])]
    assert (
        collect_sorted_tuples(
            text_files.rejected_lines(text_files.parse_and_validate_lines(lines_df))
        )
        == expected
    )


def test_columns_resolve_by_name_and_invalid_line_rejects_only_its_file(spark):
    reversed_col_lines = [
        ";".join(reversed(line.split(";")))
        for line in (HEADER.upper(), VALID_LINE, VALID_LINE)
    ]
    lines_df = make_file_lines(
        spark, {1: reversed_col_lines, 2: [HEADER, VALID_LINE, "x"], 3: [HEADER]}
    )
    validated_df = text_files.parse_and_validate_lines(lines_df)
    ledger_df = text_files.file_ledger(validated_df)
    reading_ts = at("2008-02-01")
    assert collect_sorted_tuples(ledger_df) == [
        (1, "loaded", 2, reading_ts, reading_ts),
        (2, "refused", 0, None, None),
        (3, "loaded", 0, None, None),
    ]
    accepted_df = text_files.get_accepted_readings(validated_df, ledger_df)
    assert (
        collect_sorted_tuples(accepted_df, TS, POWER, VOLTAGE)
        == [(reading_ts, 2.4, 238)] * 2
    )


def test_line_numbers_are_preserved_across_input_splits(spark, configure, tmp_path):
    lines = [f"line {n}" + "." * (n % 50) if n % 7 else "" for n in range(1, 400)]
    (tmp_path / "meter_id=42").mkdir()
    (tmp_path / "meter_id=42" / "long.txt").write_text("\n".join(lines) + "\n")
    (tmp_path / "household.txt.gz").write_bytes(gzip.compress(b"a\r\nb"))
    configure("spark.sql.files.maxPartitionBytes", 1500)
    actual = collect_sorted_tuples(
        text_files.read_lines(spark, str(tmp_path)), METER, "line_no", "line_text"
    )
    assert actual[:2] == [(0, 1, "a\r"), (0, 2, "b")]
    assert actual[2:] == [(42, n, text) for n, text in enumerate(lines, 1)]


def test_materialized_lines_are_smaller_than_source_file(spark, tmp_path):
    source_file = tmp_path / "delivery.txt"
    source_file.write_text(
        "\n".join(VALID_LINE.replace("2.400", str(n / 1000)) for n in range(20_000))
    )
    checkpoint_dir = Path(get_checkpoint_dir(spark).removeprefix("file:"))
    existing_parts = set(checkpoint_dir.rglob("part-*"))
    lines_df = text_files.read_lines(spark, str(source_file))
    bytes_written = sum(
        part.stat().st_size
        for part in set(checkpoint_dir.rglob("part-*")) - existing_parts
    )
    assert lines_df.count() == 20_000
    assert 0 < bytes_written < source_file.stat().st_size / 2
