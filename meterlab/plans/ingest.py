"""Jobs that ingest meter files into the raw table and validate the result."""

import logging
import sys
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import islice, pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlab.functions.aggregates import total
from meterlab.operators import quality
from meterlab.operators.joins import lookup
from meterlab.runtime import cached, materialize
from meterlab.schema import RAW_TABLE, TABLE_SCHEMAS
from meterlab.sources import text_files
from meterlab.sources.inputs import conform_readings
from meterlab.sources.monthly_table import VERSION, MonthlyTable
from meterlab.sources.text_files import FILE_ID, FILE_NAME
from meterlab.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

LEDGER_TABLE = "file_ledger"
QUARANTINE_TABLE = "rejected_lines"

_MAX_REJECTED_FILES_LOGGED = 10
_LEDGER_SCHEMA = (
    "file_id bigint, file_name string, status string, rows_loaded bigint, "
    "first_ts timestamp_ntz, last_ts timestamp_ntz"
)
_QUARANTINE_SCHEMA = (
    "file_id bigint, file_name string, line_no bigint, reason string, line_text string"
)


@dataclass(frozen=True)
class LoadReport:
    """Row and file counts for the raw table, from the ledger, which lists each rejected file."""

    rows_loaded: int
    files_loaded: int
    files_refused: int


def load_files(lines: DataFrame, warehouse: Warehouse) -> LoadReport:
    """Overwrite the raw table with the readings from all valid files, and publish it."""
    with cached(text_files.parse_and_validate_lines(lines)) as parsed_lines:
        _get_raw_table(warehouse).overwrite(
            validate_and_record_files(parsed_lines, warehouse)
        )
    return _finalize_load(warehouse)


def load_new_files(
    lines: DataFrame, warehouse: Warehouse, commits: int = 8
) -> LoadReport:
    """Append files not yet in the ledger, so an interrupted load can safely be rerun.

    Files are split into at most ``commits`` batches by ID range. A batch's readings and ledger
    entries become visible atomically with the new version of the raw table.
    """
    processed_ids = read_ledger(warehouse).select(FILE_ID)
    pending_lines = lookup(lines, processed_ids, [FILE_ID], "anti", spread_by="line_no")
    return _append_batches(_split_by_file(pending_lines, commits), warehouse)


def load_new_from_folder(
    folder: str, warehouse: Warehouse, files_per_commit: int = 100_000
) -> LoadReport:
    """Load text files from a folder incrementally, like :func:`load_new_files`.

    Files are selected from the directory listing and read once. A rejected file is retried if its
    size or modification time has changed. A loaded file is never reread.
    """
    ledger = read_ledger(warehouse)
    pending_files = (
        text_files.list_files(warehouse.spark, folder)
        .join(ledger, FILE_ID, "anti")
        .join(ledger.where(F.col("status") == "loaded"), FILE_NAME, "anti")
    )
    file_names = materialize(pending_files.select(FILE_NAME)).toLocalIterator()
    paths = (text_files.uri_to_reader_path(name) for (name,) in file_names)
    path_batches = iter(lambda: list(islice(paths, files_per_commit)), [])
    batches = (
        text_files.read_lines(warehouse.spark, *batch_paths)
        for batch_paths in path_batches
    )
    return _append_batches(batches, warehouse)


def validate_and_record_files(
    parsed_lines: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Write the ledger and quarantine for the raw table's next commit; return accepted readings."""
    version = warehouse.readings(RAW_TABLE).next_version()
    ledger = warehouse.write_version(
        LEDGER_TABLE, version, text_files.file_ledger(parsed_lines)
    )
    warehouse.write_version(
        QUARANTINE_TABLE, version, text_files.rejected_lines(parsed_lines)
    )
    return text_files.get_accepted_readings(parsed_lines, ledger)


def invalidate_incomplete_load(warehouse: Warehouse) -> None:
    """Clear an interrupted load's entries before another job commits the same version number."""
    version = warehouse.readings(RAW_TABLE).next_version()
    for name, schema in {
        LEDGER_TABLE: _LEDGER_SCHEMA,
        QUARANTINE_TABLE: _QUARANTINE_SCHEMA,
    }.items():
        warehouse.write_version(
            name, version, warehouse.read_versions(name, [], schema)
        )


def quarantine_lines(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write each line that would get its file rejected, with the reason, without loading data."""
    with cached(text_files.parse_and_validate_lines(lines)) as parsed_lines:
        return warehouse.write(
            f"{QUARANTINE_TABLE}_preview", text_files.rejected_lines(parsed_lines)
        )


def read_ledger(warehouse: Warehouse) -> DataFrame:
    """Return one row per file that was loaded, or rejected on its latest attempt."""
    entries = _read_committed(
        warehouse, LEDGER_TABLE, f"{_LEDGER_SCHEMA}, {VERSION} int"
    )
    file_window = Window.partitionBy(
        F.coalesce(FILE_NAME, F.col(FILE_ID).cast("string"))
    )
    with_latest_version = entries.withColumn("latest", F.max(VERSION).over(file_window))
    is_current = (F.col(VERSION) == F.col("latest")) | (F.col("status") == "loaded")
    return with_latest_version.where(is_current).drop(VERSION, "latest")


def read_quarantine(warehouse: Warehouse) -> DataFrame:
    """Return the invalid lines of currently rejected files, with their reasons and full text."""
    lines = _read_committed(warehouse, QUARANTINE_TABLE, _QUARANTINE_SCHEMA)
    return lookup(
        lines,
        read_ledger(warehouse).select(FILE_ID),
        [FILE_ID],
        "semi",
        spread_by="line_no",
    )


def inspect_raw_table(raw: DataFrame) -> DataFrame:
    """Print the first rows of the raw table to stderr and return a summary per meter."""
    readings = conform_readings(raw)
    print(
        quality.preview_readings(readings).toPandas().to_string(index=False),
        file=sys.stderr,
    )
    return quality.summarize_readings(readings)


def _append_batches(batches: Iterable[DataFrame], warehouse: Warehouse) -> LoadReport:
    for lines in batches:
        with cached(text_files.parse_and_validate_lines(lines)) as parsed_lines:
            _get_raw_table(warehouse).append(
                validate_and_record_files(parsed_lines, warehouse)
            )
    return _finalize_load(warehouse)


def _get_raw_table(warehouse: Warehouse) -> MonthlyTable:
    table = warehouse.readings(RAW_TABLE)
    table.create(TABLE_SCHEMAS[RAW_TABLE])
    return table


def _read_committed(warehouse: Warehouse, table_name: str, schema: str) -> DataFrame:
    """Read one of the raw table's audit tables, excluding overwritten and uncommitted versions."""
    raw_table = warehouse.readings(RAW_TABLE)
    first_version = raw_table.snapshot().first_version if raw_table.exists() else 0
    return warehouse.read_versions(
        table_name, range(first_version, raw_table.next_version()), schema
    )


def _split_by_file(lines: DataFrame, max_batches: int) -> list[DataFrame]:
    """Split the lines into at most ``max_batches`` file ID ranges with similar file counts."""
    file_ids = lines.select(FILE_ID).distinct()
    fractions = [(i + 1) / max_batches for i in range(max_batches)]
    quantiles = file_ids.agg(F.percentile_approx(FILE_ID, fractions)).first()[0]
    if quantiles is None:
        return []
    batches = []
    for lower_bound, upper_bound in pairwise(
        [None, *sorted(set(quantiles))[:-1], None]
    ):
        batch = (
            lines if lower_bound is None else lines.where(F.col(FILE_ID) > lower_bound)
        )
        batches.append(
            batch if upper_bound is None else batch.where(F.col(FILE_ID) <= upper_bound)
        )
    return batches


def _finalize_load(warehouse: Warehouse) -> LoadReport:
    """Publish the raw table, check its row count against the ledger and log the outcome."""
    ledger = read_ledger(warehouse)
    is_loaded = F.col("status") == "loaded"
    counts = ledger.agg(
        total("rows_loaded"), F.count_if(is_loaded), F.count_if(~is_loaded)
    )
    report = LoadReport(*counts.first())
    row_count = warehouse.publish(RAW_TABLE).count()
    # Streaming ingestion deduplicates readings, so the row count may be below the ledger total.
    was_streamed = warehouse.readings(RAW_TABLE).snapshot().last_batch >= 0
    if row_count > report.rows_loaded or (
        row_count < report.rows_loaded and not was_streamed
    ):
        raise RuntimeError(
            f"The raw table has {row_count} rows, the ledger {report.rows_loaded}."
        )

    log.info("Loaded %d rows from %d files", report.rows_loaded, report.files_loaded)
    if report.files_refused:
        rejected_files = ledger.where(~is_loaded).selectExpr(
            f"coalesce({FILE_NAME}, string({FILE_ID}))"
        )
        examples = ", ".join(
            name for (name,) in rejected_files.take(_MAX_REJECTED_FILES_LOGGED)
        )
        message = "Refused %d files, such as %s; %s names them all"
        log.warning(
            message, report.files_refused, examples, warehouse.path(LEDGER_TABLE)
        )
    return report
