"""The command line: one command per job, all working on the tables of one warehouse."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict, fields
from datetime import date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlab.functions.sql import register_sql_functions
from meterlab.functions.tariffs import STANDARD_TARIFF, Tariff
from meterlab.operators import billing, shifting
from meterlab.operators.date_ranges import DEFAULT_END, DEFAULT_START, FleetRange
from meterlab.operators.gaps import MAX_GAP_ROWS
from meterlab.plans import (
    analysis,
    cleaning,
    closing,
    end_to_end,
    ingest,
    profiling,
    reports,
    upkeep,
)
from meterlab.plans.corrections import CURRENT_TABLE, CurrentReadings
from meterlab.plans.dashboard import Dashboard
from meterlab.queries.catalog import get_all_queries
from meterlab.runtime import build_session
from meterlab.schema import CLEAN_TABLE, METERED_CIRCUITS, RAW_TABLE, TABLE_SCHEMAS
from meterlab.sources.inputs import conform_readings
from meterlab.sources.text_files import read_lines
from meterlab.sources.warehouse import Warehouse
from meterlab.streaming import gaps, loading, monitoring
from meterlab.streaming.feeds import read_parquet_stream, read_text_stream
from meterlab.streaming.jobs import StreamJob

log = logging.getLogger("meterlab")

Command = Callable[[SparkSession, Namespace], DataFrame]

_DISTRICT_STREAMING_JOBS = (monitoring.RangeAlerts, monitoring.DistrictLoad)
_UPDATE_STREAMING_JOBS = (loading.ReadingUpserts, monitoring.UpdateLateness)
_ORDERED_STREAMING_JOBS = (gaps.GapFilling, gaps.OutageAlerts)
_READING_STREAMING_JOBS = (
    *_ORDERED_STREAMING_JOBS,
    monitoring.DailyCost,
    monitoring.ReportingSessions,
)
_STREAMING_JOBS = {
    job.name: job
    for job in _READING_STREAMING_JOBS
    + _DISTRICT_STREAMING_JOBS
    + _UPDATE_STREAMING_JOBS
}


def load(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load meter text files into the raw table."""
    warehouse = _get_warehouse(spark, options)
    if options.resume:
        ingest.load_new_from_folder(options.files, warehouse)
    else:
        ingest.load_files(read_lines(spark, options.files), warehouse)
    return ingest.read_ledger(warehouse).orderBy("status", ascending=False)


def watch(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load meter text files into the raw table continuously, as they land."""
    job = loading.FileIngest(_get_warehouse(spark, options))
    _run_streaming_job(job, read_text_stream(spark, options.files), options)
    return ingest.read_ledger(job.warehouse)


def stream(spark: SparkSession, options: Namespace) -> DataFrame:
    """Keep a live table current from the Parquet files that land in a folder."""
    job_class = _STREAMING_JOBS[options.table]
    arguments = [_get_warehouse(spark, options)]
    if job_class in _DISTRICT_STREAMING_JOBS:
        if options.meters is None:
            raise ValueError(
                f"{options.table} needs the register of meters; pass --meters."
            )
        arguments.append(_read(spark, "meters", options.meters))
    job = job_class(*arguments)
    schema = TABLE_SCHEMAS[
        "reading_updates" if job_class in _UPDATE_STREAMING_JOBS else RAW_TABLE
    ]
    _run_streaming_job(job, read_parquet_stream(spark, options.feed, schema), options)
    return job.read()


def late(spark: SparkSession, options: Namespace) -> DataFrame:
    """Write out the readings that a live table had to set aside because they came out of order."""
    job = _STREAMING_JOBS[options.table](_get_warehouse(spark, options))
    return _get_output_warehouse(spark, options).write(
        options.table, job.late_readings()
    )


def check(spark: SparkSession, options: Namespace) -> DataFrame:
    """Show the first raw readings and each meter's counts and time range."""
    return ingest.inspect_raw_table(_read_raw(spark, options))


def clean(spark: SparkSession, options: Namespace) -> DataFrame:
    """Publish the clean table, with every quality profile and the readings to review."""
    warehouse = _get_warehouse(spark, options)
    return profiling.clean_and_profile(
        warehouse, _read_raw(spark, options), options.max_gap
    )["findings"]


def merge(spark: SparkSession, options: Namespace) -> DataFrame:
    """Apply updates to the table of current readings, which starts as the raw table."""
    current = CurrentReadings(_get_warehouse(spark, options).readings(CURRENT_TABLE))
    if not current.table.exists():
        current.load(conform_readings(_read_raw(spark, options)))
    return current.merge(_read(spark, "reading_updates", options.updates))


def refresh(spark: SparkSession, options: Namespace) -> DataFrame:
    """Bring the clean table up to date with all updates that the raw table lacks."""
    updates = _read(spark, "reading_updates", options.updates)
    warehouse = _get_warehouse(spark, options)
    return cleaning.refresh_clean(
        _read_raw(spark, options), updates, warehouse, options.max_gap
    )


def compact(spark: SparkSession, options: Namespace) -> DataFrame:
    """Leave only current rows in a table's folder, so that any Parquet reader can use it."""
    return upkeep.compact_table(_get_warehouse(spark, options), options.table)


def consumption(spark: SparkSession, options: Namespace) -> DataFrame:
    """Write load curves, monthly energy and the circuit breakdown."""
    tables = analysis.analyse_consumption(
        _read_clean(spark, options), _get_output_warehouse(spark, options)
    )
    return tables["consumption_summary"]


def tariffs(spark: SparkSession, options: Namespace) -> DataFrame:
    """Write flat and time-of-use bills and the savings from shifting a circuit."""
    tables = analysis.analyse_tariff(
        _read_clean(spark, options),
        _get_output_warehouse(spark, options),
        _build_tariff(options),
        tuple(options.years),
        options.scenario_year,
        options.circuit,
    )
    return tables["yearly_savings"]


def report(spark: SparkSession, options: Namespace) -> DataFrame:
    """Write the report for a month, or without one for each meter's latest complete month."""
    readings = _read_clean(spark, options)
    output = _get_output_warehouse(spark, options)
    tariff = _build_tariff(options)
    if options.month is not None:
        return reports.report_month(readings, options.month, output, tariff)
    return reports.require_report(reports.report_latest(readings, output, tariff))


def orders(spark: SparkSession, options: Namespace) -> DataFrame:
    """Write the reports in a queue of orders, and record how each order fared."""
    queue = _read(spark, "report_requests", options.queue)
    output = _get_output_warehouse(spark, options, "report")
    return reports.run_orders(
        _read_clean(spark, options), queue, output, _build_tariff(options)
    )


def close(spark: SparkSession, options: Namespace) -> DataFrame:
    """Take in readings and updates up to a cut-off, clean them, and archive the default reports."""
    readings = conform_readings(_read_raw(spark, options))
    updates = _read(spark, "reading_updates", options.updates)
    warehouse = _get_warehouse(spark, options)
    return closing.close_books(
        readings, updates, options.until, warehouse, _build_tariff(options)
    )


def backfill(spark: SparkSession, options: Namespace) -> DataFrame:
    """Write the report for every month that is new or has changed since the last backfill."""
    table = _get_warehouse(spark, options).readings(CLEAN_TABLE)
    return reports.backfill(
        table, _get_output_warehouse(spark, options, "report"), _build_tariff(options)
    )


def dashboard(spark: SparkSession, options: Namespace) -> DataFrame:
    """Write the dashboard's panels for a date range and tariff."""
    selection = FleetRange(options.start, options.end, _build_tariff(options))
    with Dashboard(_read_clean(spark, options)) as board:
        return board.export(_get_output_warehouse(spark, options), selection)["kpis"]


def run_all(spark: SparkSession, options: Namespace) -> DataFrame:
    """Go from text files to savings, skipping the stages that have already finished."""
    return end_to_end.files_to_savings(
        options.files, _get_warehouse(spark, options), _build_tariff(options)
    )


def sql(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run Spark SQL over power_readings and power_readings_clean."""
    warehouse = _get_warehouse(spark, options)
    for name in (RAW_TABLE, CLEAN_TABLE):
        if warehouse.readings(name).exists():
            warehouse.publish(name)
    register_sql_functions(spark)
    return spark.sql(options.statement)


def query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run one of the ready-made queries on a folder of input tables."""
    result = get_all_queries()[options.name](spark, options.data_dir)
    if options.output is None:
        return result
    return Warehouse(spark, options.output, file_format=options.format).write(
        options.name, result
    )


def build_parser() -> ArgumentParser:
    """The parser for all commands."""
    parser = ArgumentParser(
        prog="meterlab", description="Smart-meter analytics on Apache Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def add(
        command: Command, *option_groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        name = command.__name__.replace("_", "-")
        own = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        own.set_defaults(run=command)
        own.add_argument(
            "--show", type=int, default=20, metavar="N", help="rows to print"
        )
        for add_options in option_groups:
            add_options(own)
        return own

    own = add(load, _warehouse_options, _file_options)
    own.add_argument(
        "--resume", action="store_true", help="add only the files not yet loaded"
    )
    add(watch, _warehouse_options, _file_options, _trigger_options)
    own = add(stream, _warehouse_options, _trigger_options)
    own.add_argument(
        "table", choices=_STREAMING_JOBS, metavar="table", help="one of: %(choices)s"
    )
    own.add_argument("feed", help="the folder in which readings or updates land")
    own.add_argument(
        "--meters", help="Parquet data of the register, for tables by district"
    )
    own = add(late, _warehouse_options, _output_options)
    own.add_argument("table", choices=[job.name for job in _ORDERED_STREAMING_JOBS])
    add(check, _warehouse_options, _raw_options)
    add(clean, _warehouse_options, _raw_options, _gap_options)
    add(merge, _warehouse_options, _raw_options, _update_options)
    add(refresh, _warehouse_options, _raw_options, _gap_options, _update_options)
    own = add(compact, _warehouse_options)
    tables = (CLEAN_TABLE, RAW_TABLE, CURRENT_TABLE)
    own.add_argument("--table", choices=tables, default=CLEAN_TABLE)
    add(consumption, _warehouse_options, _output_options)

    priced = (_warehouse_options, _output_options, _tariff_options)
    own = add(tariffs, *priced)
    own.add_argument("--years", type=int, nargs=2, default=billing.FULL_YEARS)
    own.add_argument("--scenario-year", type=int, default=shifting.SCENARIO_YEAR)
    own.add_argument(
        "--circuit", choices=METERED_CIRCUITS, default=shifting.SHIFTABLE_CIRCUIT
    )
    add(report, *priced).add_argument("month", nargs="?", help="YYYY-MM")
    add(backfill, *priced)
    add(orders, *priced).add_argument("queue", help="Parquet data of report orders")
    own = add(close, _warehouse_options, _raw_options, _update_options, _tariff_options)
    own.add_argument(
        "--until", type=datetime.fromisoformat, required=True, help="not included"
    )
    own = add(dashboard, *priced)
    own.add_argument("--start", type=date.fromisoformat, default=DEFAULT_START)
    own.add_argument(
        "--end", type=date.fromisoformat, default=DEFAULT_END, help="included"
    )
    add(run_all, _warehouse_options, _file_options, _tariff_options)
    add(sql, _warehouse_options).add_argument("statement")
    own = add(query, _output_options)
    own.add_argument(
        "name", choices=get_all_queries(), metavar="name", help="one of: %(choices)s"
    )
    own.add_argument("data_dir", help="the folder that holds <table>.parquet")
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command, print the first rows of its result and return the exit status."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        result = options.run(build_session(), options)
        ordered = result if options.run in (load, sql) else _sort_for_display(result)
        ordered.show(options.show, truncate=False)
    except (ValueError, FileNotFoundError, AnalysisException) as problem:
        log.error("%s", problem)
        return 1
    return 0


def _sort_for_display(rows: DataFrame) -> DataFrame:
    """Ordered by each column in turn. A ranking goes by ``position`` within its first column."""
    first, *others = rows.columns
    ranked_first = sorted(others, key=lambda column: column != "position")
    return rows.orderBy(*map(F.asc_nulls_last, [first, *ranked_first]))


def _warehouse_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--warehouse", required=True, help="the folder that holds the tables"
    )
    parser.add_argument(
        "--database", help="also register the tables in this catalog database"
    )


def _file_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "files", help="the text files; a folder meter_id=<id> names their meter"
    )


def _trigger_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--every", default="1 minute", help="how often to look for files"
    )
    parser.add_argument(
        "--once", action="store_true", help="stop when the present files are read"
    )


def _update_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "updates", help="Parquet data of late readings, corrections, withdrawals"
    )


def _raw_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--raw", help="Parquet readings to use instead of the loaded raw table"
    )


def _gap_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--max-gap", type=int, default=MAX_GAP_ROWS, help="longest gap to fill"
    )


def _output_options(parser: ArgumentParser) -> None:
    parser.add_argument("--output", help="the folder for the results")
    parser.add_argument("--format", choices=("parquet", "csv"), default="parquet")


def _tariff_options(parser: ArgumentParser) -> None:
    for term, default in asdict(STANDARD_TARIFF).items():
        flag = f"--{term.replace('_', '-')}"
        parser.add_argument(
            flag, type=type(default), default=default, help="default %(default)s"
        )


def _get_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    return Warehouse(spark, options.warehouse, options.database)


def _run_streaming_job(job: StreamJob, feed: DataFrame, options: Namespace) -> None:
    trigger = (
        {"availableNow": True} if options.once else {"processingTime": options.every}
    )
    job.start(feed, **trigger).awaitTermination()


def _read(spark: SparkSession, table: str, path: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(path)


def _read_raw(spark: SparkSession, options: Namespace) -> DataFrame:
    if options.raw is not None:
        return spark.read.parquet(options.raw)
    return _get_warehouse(spark, options).readings(RAW_TABLE).read()


def _read_clean(spark: SparkSession, options: Namespace) -> DataFrame:
    return _get_warehouse(spark, options).readings(CLEAN_TABLE).read_with_month()


def _get_output_warehouse(
    spark: SparkSession, options: Namespace, section: str | None = None
) -> Warehouse:
    root = options.output or _get_warehouse(spark, options).path(
        section or options.command
    )
    return Warehouse(spark, root, file_format=options.format)


def _build_tariff(options: Namespace) -> Tariff:
    return Tariff(*(getattr(options, term.name) for term in fields(Tariff)))
