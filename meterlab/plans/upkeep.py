"""Compaction of readings tables, so any tool can read their directories as plain Parquet."""

import logging

from pyspark.sql import DataFrame

from meterlab.plans.ingest import invalidate_incomplete_load
from meterlab.schema import RAW_TABLE
from meterlab.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def compact_table(warehouse: Warehouse, table_name: str) -> DataFrame:
    """Compact a table's directory to only its current rows, and read it back as plain Parquet.

    Fragmented month partitions are rewritten and the table is republished. Superseded versions and
    uncommitted writes are then moved to ``<table_name>_retired``, where they remain until deleted
    manually. An interrupted run loses no data and can be retried. Do not run this while another
    job is reading or writing the table.
    """
    table = warehouse.readings(table_name)
    row_count = table.read().count()
    if table_name == RAW_TABLE:
        invalidate_incomplete_load(warehouse)
    table.compact()
    _validate_row_count(warehouse.publish(table_name), row_count)
    log.info(
        "Folders that %s no longer needs are in %s", table_name, table.retire_unused()
    )
    return _validate_row_count(table.read_plain(), row_count)


def _validate_row_count(df: DataFrame, expected: int) -> DataFrame:
    if (actual := df.count()) != expected:
        raise RuntimeError(
            f"The table had {expected} rows before compaction and has {actual} now."
        )
    return df
