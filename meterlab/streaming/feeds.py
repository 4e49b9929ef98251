"""Streaming sources and replay of historical data through a streaming job."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterlab.functions.calendar import wall_clock
from meterlab.schema import TS
from meterlab.sources import storage
from meterlab.sources.text_files import with_file_metadata
from meterlab.streaming.jobs import StreamJob

MAX_BATCH_BYTES = 64 * 2**30

# By default Spark ignores files over a week older than the newest, such as moved or restored files.
_MAX_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    max_batch_bytes: int | None = MAX_BATCH_BYTES,
) -> DataFrame:
    """Read a directory of Parquet files, or a single Parquet file, as a stream.

    ``max_batch_bytes`` splits a backlog into several micro-batches without dropping any rows.
    """
    reader = spark.readStream.options(**_MAX_FILE_AGE_OPTIONS).schema(schema)
    if max_batch_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    if storage.is_file(spark, path):
        # The file source only accepts directories and globs, so convert the file path to a glob.
        directory, separator, file_name = path.rpartition("/")
        path = f"{directory}{separator}{{{file_name}}}"
    return reader.parquet(path)


def read_text_stream(
    spark: SparkSession, directory: str, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream lines from the meter text files under a directory. Batches contain whole files."""
    reader = spark.readStream.options(
        **_MAX_FILE_AGE_OPTIONS, maxBytesPerTrigger=max_batch_bytes
    )
    return with_file_metadata(
        reader.text(directory, lineSep="\n", recursiveFileLookup=True)
    )


def replay_in_time_order(
    readings_df: DataFrame, job: StreamJob, n_batches: int
) -> None:
    """Replay stored readings through a new job in ``n_batches`` consecutive, equal time ranges.

    Use this to backfill a job that expects its input in event-time order.
    """
    spark = readings_df.sparkSession
    landing_dir = storage.create_scratch_dir(spark, "replay")
    feed = read_parquet_stream(spark, landing_dir, readings_df.schema)
    min_ts, max_ts = readings_df.agg(F.min(TS), F.max(TS)).first()
    bounds = (
        [min_ts + (max_ts - min_ts) * i / n_batches for i in range(1, n_batches)]
        if min_ts
        else []
    )
    for lower, upper in pairwise([None, *bounds, None]):
        batch_df = (
            readings_df
            if lower is None
            else readings_df.filter(F.col(TS) > wall_clock(lower))
        )
        batch_df = (
            batch_df
            if upper is None
            else batch_df.filter(F.col(TS) <= wall_clock(upper))
        )
        batch_df.write.mode("append").parquet(landing_dir)
        job.catch_up(feed)
