"""Helpers for comparing results, ignoring row order and tolerating floating-point error."""

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from meterlab.queries.catalog import get_equivalent_sql
from meterlab.schema import TABLE_SCHEMAS
from meterlab.sources.inputs import table_path


def run_equivalent_sql(query_name: str, data_dir: str) -> pa.Table:
    """Run a query's equivalent SQL in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{table_path(data_dir, table)}'"
            )
        return pa.table(connection.sql(get_equivalent_sql(query_name)))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, including duplicate counts."""
    actual = _to_sorted_table(actual)
    expected = _to_sorted_table(expected)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for name in actual.schema.names:
        mismatches = np.flatnonzero(~_null_safe_equal(actual[name], expected[name]))
        assert not mismatches.size, (
            f"{name} differs in {mismatches.size} rows, first in\n"
            f"{actual.take(mismatches[:2]).to_pylist()}, expected\n"
            f"{expected.take(mismatches[:2]).to_pylist()}"
        )


def _null_safe_equal(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    both_null = pc.and_(left.is_null(), right.is_null()).to_numpy()
    if pa.types.is_floating(left.type):
        return both_null | np.isclose(
            left.to_numpy(), right.to_numpy(), rtol=1e-9, atol=1e-9
        )
    return both_null | pc.equal(left, right).fill_null(False).to_numpy()


def _to_sorted_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
