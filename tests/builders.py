"""Helpers for building small test inputs."""

from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from meterlab.schema import METER, POWER, RAW_TABLE, TABLE_SCHEMAS, TS

HEADER = (
    "Date;Time;Global_active_power;Global_reactive_power;Voltage;Global_intensity;"
    "Sub_metering_1;Sub_metering_2;Sub_metering_3"
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
}


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def make_arrow_table(schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table given a DDL schema or input table name. Missing keys become null."""
    fields = dict(
        field.split() for field in TABLE_SCHEMAS.get(schema, schema).split(", ")
    )
    records = [row if isinstance(row, dict) else dict(zip(fields, row)) for row in rows]
    return pa.Table.from_pylist(
        records, pa.schema({n: _ARROW_TYPES[t] for n, t in fields.items()})
    )


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows), TABLE_SCHEMAS.get(schema, schema)
    )


def readings(spark: SparkSession, rows: Iterable[dict | tuple]) -> DataFrame:
    return make_df(spark, RAW_TABLE, rows)


def make_series(
    power_values: Sequence[float | None],
    start: str = "2008-03-03 12:00",
    meter: int = 1,
    minutes: Sequence[float] | None = None,
    **measures: Sequence[float | None],
) -> list[dict]:
    """Build one meter's rows, a minute apart unless ``minutes`` gives offsets from ``start``."""
    return [
        {
            METER: meter,
            TS: at(start) + timedelta(minutes=minutes[index] if minutes else index),
            POWER: power,
            **{name: values[index] for name, values in measures.items()},
        }
        for index, power in enumerate(power_values)
    ]


def make_file_lines(
    spark: SparkSession, files: dict[int, Sequence[str]], meter: int = 1
) -> DataFrame:
    rows = [
        (file_id, line_no, meter, text)
        for file_id, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]
    return make_df(spark, "meter_file_lines", rows)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in ascending order."""
    selected_df = df.select(*(columns or df.columns))
    return [
        tuple(row)
        for row in selected_df.coalesce(1)
        .sortWithinPartitions(selected_df.columns)
        .collect()
    ]
