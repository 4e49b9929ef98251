"""Readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession

from meterlab.schema import MEASURES, METER, RAW_TABLE, TABLE_SCHEMAS, TS

# Assigned to readings without a meter ID, such as a single-household dataset.
DEFAULT_METER_ID = 0


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table's Parquet file or directory under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from ``data_dir`` using its schema in ``TABLE_SCHEMAS``."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw readings table from ``data_dir``."""
    return read_table(spark, data_dir, RAW_TABLE)


def conform_readings(df: DataFrame) -> DataFrame:
    """Cast readings written by other tools to the declared schema.

    A missing measure may be NaN and ``meter_id`` may be absent. ``reading_ts`` may be an ISO string
    or epoch nanoseconds written by pandas, which require ``spark.sql.legacy.parquet.nanosAsLong``.
    """
    column_types = {name.lower(): data_type for name, data_type in df.dtypes}
    timestamp_expr = TS
    if column_types.get(TS) == "bigint":
        timestamp_expr = (
            f"TIMESTAMP_NTZ '1970-01-01' + ({TS} DIV 1000) * INTERVAL 1 MICROSECOND"
        )
    return df.selectExpr(
        f"bigint({METER if METER in column_types else DEFAULT_METER_ID}) AS {METER}",
        f"CAST({timestamp_expr} AS timestamp_ntz) AS {TS}",
        *(f"nanvl(double({name}), NULL) AS {name}" for name in MEASURES),
    )
