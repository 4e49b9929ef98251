"""End-to-end CLI tests on one household's file, in the order a new user would run the commands."""

from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from meterlab.cli import main
from tests.builders import HEADER, make_arrow_table, at, make_series


@pytest.fixture(scope="module")
def household(spark, tmp_path_factory):
    """Load and clean a day at a constant 1.2 kW (half from the heater) with one null reading."""
    base_dir = tmp_path_factory.mktemp("household")
    timestamps = [
        at("2008-03-03") + timedelta(minutes=minute) for minute in range(1440)
    ]
    values = [
        "?;?;?;?;?;?;" if n == 100 else "1.2;0.1;230;5;0;0;10" for n in range(1440)
    ]
    lines = [
        f"{ts:%d/%m/%Y;%H:%M:%S};{measures}" for ts, measures in zip(timestamps, values)
    ]
    (base_dir / "readings.txt").write_text("\n".join([HEADER, *lines]))
    warehouse_args = ["--warehouse", str(base_dir / "warehouse")]
    assert main(["load", str(base_dir / "readings.txt"), *warehouse_args]) == 0
    assert main(["clean", *warehouse_args]) == 0
    return base_dir


@pytest.fixture
def run(household, capsys):
    """Provide a helper that runs a command on the warehouse and returns the first output row."""

    def run_command(*args):
        capsys.readouterr()
        assert main([*args, "--warehouse", str(household / "warehouse")]) == 0
        table = [
            line.split("|")
            for line in capsys.readouterr().out.splitlines()
            if "|" in line
        ]
        return {name.strip(): value.strip() for name, value in zip(table[0], table[1])}

    return run_command


def test_check_and_sql_read_warehouse_tables(run):
    assert run("check")["missing"] == "1"
    statement = "SELECT count(global_active_power) AS n FROM power_readings_clean"
    assert run("sql", statement)["n"] == "1440"


def test_resuming_completed_load_is_idempotent(run, household):
    assert (
        run("load", str(household / "readings.txt"), "--resume")["rows_loaded"]
        == "1440"
    )
    assert run("check")["n_rows"] == "1440"


def test_sql_can_group_by_formatted_timestamps(run):
    statement = (
        "SELECT strftime('%H', reading_ts) AS label, count(*) AS n FROM power_readings "
        "GROUP BY label ORDER BY label"
    )
    assert run("sql", statement).items() >= {"label": "00", "n": "60"}.items()


def test_report_accepts_rate_and_output_options(run, tmp_path):
    output_args = ["--output", str(tmp_path), "--format", "csv"]
    summary = run("report", "2008-03", "--peak-rate", "0.5", *output_args)
    assert float(summary["total_cost_eur"]) == pytest.approx(
        1.2 * (16 * 0.5 + 8 * 0.12)
    )
    assert len(list(tmp_path.glob("*/month=2008-03/*.csv"))) == 3


def test_tariff_analysis_computes_savings(run):
    assert float(run("tariffs")["savings_eur"]) == round(0.5 * 0.6 * 16 * 0.08, 2)


def test_dashboard_accepts_date_range_and_peak_hours(run):
    kpis = run(
        "dashboard",
        "--start",
        "2008-03-03",
        "--end",
        "2008-03-03",
        "--peak-start",
        "16",
    )
    assert float(kpis["peak_share_pct"]) == pytest.approx(25)


def test_report_fails_with_message_for_month_without_readings(household, caplog):
    assert main(["report", "1999-01", "--warehouse", str(household / "warehouse")]) == 1
    assert "no readings in 1999-01" in caplog.text


def test_default_report_fails_without_a_complete_month(household, caplog):
    assert main(["report", "--warehouse", str(household / "warehouse")]) == 1
    assert "No month is complete" in caplog.text


def test_clean_writes_data_quality_profiles(spark, household):
    findings = spark.read.parquet(str(household / "warehouse" / "findings")).first()
    assert (findings.missing_rows, findings.missing_after, findings.covered_pct) == (
        1,
        0,
        50,
    )
    assert (
        spark.read.parquet(str(household / "warehouse" / "missing_profile")).count()
        == 7
    )


def test_merge_compact_orders_and_stream_use_persistent_warehouse(
    run, household, tmp_path
):
    update = (1, 0, at("2008-03-03"), at("2008-03-05"), False, 9.0)
    updates_path = str(tmp_path / "updates.parquet")
    orders_path = str(tmp_path / "orders.parquet")
    pq.write_table(make_arrow_table("reading_updates", [update]), updates_path)
    pq.write_table(
        make_arrow_table("report_requests", [(1, 0, "2008-03")]), orders_path
    )
    assert run("merge", updates_path)["was_stored"] == "true"
    assert run("compact", "--table", "current_readings")["global_active_power"] == "9.0"
    assert pq.read_table(household / "warehouse" / "current_readings").num_rows == 1440
    assert run("orders", orders_path)["status"] == "ok"
    assert run("stream", "update_lateness", updates_path, "--once")["n_late"] == "1"


def test_late_command_exports_late_arriving_stream_readings(run, household, tmp_path):
    for batch_id, rows in enumerate(
        [make_series([1, 2]), make_series([9], "2008-03-03 11:00")]
    ):
        pq.write_table(
            make_arrow_table("power_readings", rows), tmp_path / f"{batch_id}.parquet"
        )
        run("stream", "filled_readings", str(tmp_path), "--once")
    assert run("late", "filled_readings")["global_active_power"] == "9.0"
    assert (
        pq.read_table(household / "warehouse" / "late" / "filled_readings").num_rows
        == 1
    )


def test_query_prints_sorted_results(spark, odd_fleet, capsys):
    assert main(["query", "hourly_load_curve", odd_fleet, "--show", "60"]) == 0
    table = [
        line.split("|") for line in capsys.readouterr().out.splitlines() if "|" in line
    ]
    keys = [(int(row[1]), int(row[2])) for row in table[1:]]
    assert len(keys) == 60 and keys == sorted(keys)


def test_query_writes_results_to_output_directory(spark, odd_fleet, tmp_path):
    assert (
        main(["query", "readings_preview", odd_fleet, "--output", str(tmp_path)]) == 0
    )
    assert spark.read.parquet(str(tmp_path / "readings_preview")).count() == 5
