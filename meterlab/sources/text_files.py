"""Read and validate semicolon-delimited meter files::

    Date;Time;Global_active_power;Global_reactive_power;Voltage;Global_intensity;Sub_metering_1;...
    9/4/2009;07:41:00;1.372;0.064;236.180;5.800;0.000;1.000;15.000

The header on line 1 lists the date, time and seven measures, in any order and case. Dates are
day-first. An invalid header or line rejects the entire file, since a partial load would look like
an outage. Implausible values are not an error here; the cleaning stage reports them.

Files are represented as a DataFrame of lines (``file_id``, ``line_no``, ``meter_id``,
``line_text``), so a large file can be parsed in parallel.
"""

import re
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlab.functions.aggregates import any_of, alias_columns, null_unless
from meterlab.operators.joins import lookup
from meterlab.operators.series import cumulative_frame
from meterlab.runtime import (
    BYTES_PER_TASK,
    estimate_size_bytes,
    materialize,
    estimate_task_count,
)
from meterlab.schema import MEASURES, METER, READING_KEY, TS
from meterlab.sources.inputs import DEFAULT_METER_ID
from meterlab.sources.scratch import TableWriter, store

FILE_ID = "file_id"
FILE_NAME = "file_name"

# File format: delimiter, header names, null markers and characters to trim.
SEPARATOR = ";"
HEADER_NAMES = ("date", "time", *MEASURES)
NULL_MARKERS = ("?", "NaN", "")
PADDING = " \r\N{BYTE ORDER MARK}"

# The file ID includes size and modification time, so a file corrected in place is treated as new.
_FILE_IDENTITY_EXPRS = (
    "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time) "
    f"AS {FILE_ID}",
    f"_metadata.file_path AS {FILE_NAME}",
)
_FILE_LEVEL_ERRORS = ("meter", "header")
_NUMBER_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_DATE_PATTERN = r"([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})"
_TIME_PATTERN = r"((?:[01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9])"


def read_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Read files or directories recursively into numbered lines with their ``file_name``.

    The meter ID comes from a ``meter_id=<id>`` path segment, if present, and is null if that ID
    is not an integer. A zero-byte file produces one empty line.
    """
    text = spark.read.text(list(paths), lineSep="\n", recursiveFileLookup=True)
    empty_files_df = list_files(spark, *paths).filter("is_empty").drop("is_empty")
    blank_lines_df = empty_files_df.withColumns(
        {"split_start": F.lit(0), "line_text": F.lit("")}
    )
    return number_lines(with_file_metadata(text).unionByName(blank_lines_df))


def list_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Return ``file_id``, ``file_name`` and ``is_empty`` for each file, without opening it."""
    files_df = spark.read.format("binaryFile").load(
        list(paths), recursiveFileLookup=True
    )
    # Spark lists zero-byte files but returns no rows for them.
    file_names = pa.table({FILE_NAME: pa.array(files_df.inputFiles(), pa.string())})
    normalized_uri = F.regexp_replace(FILE_NAME, "^([a-z0-9]+):///", "$1:/").alias(
        FILE_NAME
    )
    listing_df = spark.createDataFrame(file_names).select(normalized_uri)
    return listing_df.join(
        files_df.selectExpr(*_FILE_IDENTITY_EXPRS), FILE_NAME, "left"
    ).select(
        F.coalesce(FILE_ID, F.xxhash64(FILE_NAME)).alias(FILE_ID),
        FILE_NAME,
        F.col(FILE_ID).isNull().alias("is_empty"),
    )


def uri_to_reader_path(file_uri: str) -> str:
    """Decode a file URI and escape glob characters so that a reader matches only that file."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", unquote(file_uri))


def with_file_metadata(text: DataFrame) -> DataFrame:
    """Add the file ID, file name and input split offset to rows from Spark's text source."""
    split_start_expr = "_metadata.file_block_start AS split_start"
    return text.selectExpr(
        *_FILE_IDENTITY_EXPRS, split_start_expr, "value AS line_text"
    )


def number_lines(df: DataFrame, table_writer: TableWriter = store) -> DataFrame:
    """Add line numbers and meter IDs to the output of :func:`with_file_metadata`.

    ``table_writer`` materializes the lines in a compressed columnar format. Lines are numbered
    within each input split as it is read. Only the per-split counts are combined per file, and
    computing them does not rescan the text.
    """
    # Materialize immediately so that the generated IDs stay stable if an executor is lost.
    lines = table_writer(df.withColumn("serial", F.monotonically_increasing_id()))
    file_window = cumulative_frame(Window.partitionBy(FILE_ID).orderBy("split_start"))
    split_offsets_df = materialize(
        lines.groupBy(FILE_ID, FILE_NAME, "split_start")
        .agg(F.count("*").alias("n_lines"), F.max("serial").alias("last_serial"))
        .select(
            FILE_ID,
            "split_start",
            (F.sum("n_lines").over(file_window) - F.col("last_serial")).alias("shift"),
            _extract_meter_id(F.col(FILE_NAME)).alias(METER),
        )
    )
    line_no = (F.col("serial") + F.col("shift")).alias("line_no")
    return lookup(lines, split_offsets_df, [FILE_ID, "split_start"]).select(
        FILE_ID, FILE_NAME, line_no, METER, "line_text"
    )


def parse_and_validate_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate each line using its file's header.

    Valid data lines have ``reading_ts`` and the measures. Invalid lines keep their text, with
    ``reason`` set to the first failed check: ``field_count``, ``timestamp`` or ``number``. If a
    file has a null meter ID or no valid header, all its lines get the reason ``meter`` or
    ``header``. Otherwise, headers and blank lines have neither values nor a reason.
    """
    header_positions_df = materialize(_parse_headers(lines))
    if estimate_size_bytes(lines) < BYTES_PER_TASK:
        lines = lines.repartition(
            estimate_task_count(lines), FILE_ID, F.floor(F.col("line_no") / 256)
        )

    fields = {
        name: _trim(F.try_element_at("fields", F.col("positions")[index]))
        for index, name in enumerate(HEADER_NAMES)
    }
    is_data_line = (F.col("line_no") != 1) & (_trim(F.col("line_text")) != "")
    reason = (
        F.when(F.col(METER).isNull(), "meter")
        .when(F.col("positions").isNull(), "header")
        .when(~is_data_line, None)
        .when(F.size("fields") != len(HEADER_NAMES), "field_count")
        .when(F.col(TS).isNull(), "timestamp")
        .when(any_of(_is_invalid_number(name) for name in MEASURES), "number")
    )
    return (
        lookup(lines, header_positions_df, [FILE_ID], "left", spread_by="line_no")
        .withColumn("fields", _split_fields(F.col("line_text")))
        .withColumns(fields)
        .withColumns(
            {
                TS: _parse_timestamp(),
                **{f"{name}_value": _parse_number(name) for name in MEASURES},
            }
        )
        .withColumn("reason", reason)
        .select(
            *_file_columns(lines),
            "line_no",
            "reason",
            null_unless("line_text", F.col("reason").isNotNull()).alias("line_text"),
            *READING_KEY,
            *(F.col(f"{name}_value").alias(name) for name in MEASURES),
        )
    )


def file_ledger(parsed_df: DataFrame) -> DataFrame:
    """Return each file's status (``loaded`` or ``refused``), loaded row count and time range."""
    is_loaded = F.count("reason") == 0
    aggregations = {
        "status": F.when(is_loaded, "loaded").otherwise("refused"),
        "rows_loaded": F.when(is_loaded, F.count(TS)).otherwise(0),
        "first_ts": F.when(is_loaded, F.min(TS)),
        "last_ts": F.when(is_loaded, F.max(TS)),
    }
    return parsed_df.groupBy(_file_columns(parsed_df)).agg(*alias_columns(aggregations))


def get_accepted_readings(parsed_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """Return readings from files not rejected in the materialized ledger, keeping duplicates."""
    rejected_files_df = ledger_df.filter(F.col("status") == "refused").select(FILE_ID)
    readings_df = parsed_df.filter(F.col(TS).isNotNull())
    accepted_df = lookup(
        readings_df, rejected_files_df, [FILE_ID], "anti", spread_by="line_no"
    )
    return accepted_df.select(*READING_KEY, *MEASURES)


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return invalid lines with their reason and full text. File-level errors appear on line 1."""
    line_no = F.col("line_no")
    error_line_no = F.when(F.col("reason").isin(*_FILE_LEVEL_ERRORS), 1).otherwise(
        line_no
    )
    return (
        parsed_df.filter(F.col("reason").isNotNull())
        .groupBy(*_file_columns(parsed_df), error_line_no.alias("line_no"), "reason")
        .agg(
            F.max(null_unless("line_text", line_no == error_line_no)).alias("line_text")
        )
    )


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Return the ``positions`` of ``HEADER_NAMES`` in each header, or null for an invalid header.

    Invalid headers are not filtered out, because Spark might evaluate that expensive predicate
    first, on every line.
    """
    names = F.transform(
        _split_fields(F.col("line_text")), lambda name: F.lower(_trim(name))
    )
    positions = F.transform(
        F.lit(list(HEADER_NAMES)),
        lambda name: F.array_position("names", name).cast("int"),
    )
    is_valid = (F.size("names") == len(HEADER_NAMES)) & (F.array_min(positions) > 0)
    headers_df = lines.filter(F.col("line_no") == 1).withColumn("names", names)
    return headers_df.select(
        FILE_ID, null_unless(positions, is_valid).alias("positions")
    )


def _file_columns(lines: DataFrame) -> list[str]:
    return [column for column in (FILE_ID, FILE_NAME) if column in lines.columns]


def _extract_meter_id(path: Column) -> Column:
    meter_id = F.regexp_extract(path, f"/{METER}=([+-]?[0-9]+)/", 1).try_cast("bigint")
    return F.when(path.rlike(f"/{METER}=[^/]*/"), meter_id).otherwise(DEFAULT_METER_ID)


def _split_fields(line: Column) -> Column:
    """Split a line into fields. Extra fields share one element, enough to fail the count check."""
    return F.split(line, SEPARATOR, len(HEADER_NAMES) + 1)


def _trim(text: Column) -> Column:
    return F.btrim(text, F.lit(PADDING))


def _parse_timestamp() -> Column:
    """Parse the date and time fields into a timestamp, or null if they are invalid.

    The regex converts well-formed input to ISO format; the cast then validates the calendar date.
    """
    raw_timestamp = F.concat_ws(SEPARATOR, "date", "time")
    iso = F.regexp_replace(
        raw_timestamp,
        rf"(?s)\A(?:{_DATE_PATTERN}{SEPARATOR}{_TIME_PATTERN}|.*)\z",
        "$3-$2-$1 $4",
    )
    return iso.try_cast("timestamp_ntz")


def _parse_number(name: str) -> Column:
    return F.when(F.col(name).rlike(_NUMBER_PATTERN), F.col(name).try_cast("double"))


def _is_invalid_number(name: str) -> Column:
    is_overflow = F.abs(f"{name}_value") == float("inf")
    return F.coalesce(is_overflow, ~F.col(name).isin(*NULL_MARKERS))
