"""Streaming ingestion of meter files and corrections."""

from pyspark.sql import DataFrame

from meterlab.plans.corrections import CURRENT_SCHEMA, CURRENT_TABLE, CurrentReadings
from meterlab.plans.ingest import validate_and_record_files
from meterlab.runtime import cached, materialize
from meterlab.schema import RAW_TABLE, TABLE_SCHEMAS
from meterlab.sources import text_files
from meterlab.sources.monthly_table import MonthlyTable, distinct_meter_days
from meterlab.sources.scratch import temporary_tables
from meterlab.streaming.jobs import TableStreamJob


class FileIngest(TableStreamJob):
    """Ingests files as they arrive, quarantines rejected files and deduplicates readings.

    The input is ``feeds.read_text_stream``, or a stream of the lines table in which no file spans
    batches. Conflicting readings are all kept and resolved during cleaning.
    """

    name = RAW_TABLE
    schema = TABLE_SCHEMAS[RAW_TABLE]

    def commit(self, batch_df: DataFrame, table: MonthlyTable) -> None:
        with temporary_tables(self.spark) as write_temp_table:
            lines_df = (
                batch_df
                if "line_no" in batch_df.columns
                else text_files.number_lines(batch_df, write_temp_table)
            )
            with cached(text_files.parse_and_validate_lines(lines_df)) as parsed_df:
                readings_df = validate_and_record_files(parsed_df, self.warehouse)
                existing_df = table.read_days(
                    materialize(distinct_meter_days(readings_df))
                )
                table.append(readings_df.distinct().subtract(existing_df))


class ReadingUpserts(TableStreamJob):
    """Merges late readings, corrections and deletes into the current readings, in any order."""

    name = CURRENT_TABLE
    schema = CURRENT_SCHEMA

    def commit(self, batch_df: DataFrame, table: MonthlyTable) -> None:
        CurrentReadings(table).merge(batch_df)

    def read(self) -> DataFrame:
        return CurrentReadings(self.table).read().drop("origin")
