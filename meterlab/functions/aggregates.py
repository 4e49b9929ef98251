"""Shared aggregation and reshaping expressions."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import add, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterlab.functions.rounding import round_for_comparison


def null_unless(value: Column | str, where: Column | None) -> Column:
    """Null out ``value`` on rows that do not match ``where``, so aggregates skip them."""
    column = F.col(value) if isinstance(value, str) else value
    return column if where is None else F.when(where, column)


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum ``value`` over matching rows, returning 0 instead of null if there are no values."""
    return F.coalesce(F.sum(null_unless(value, where)), F.lit(0))


def percent(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null for a zero denominator."""
    return F.when(
        round_for_comparison(denominator) != 0,
        F.try_divide(numerator * 100, denominator),
    )


def argmax_key(value: Column, label: Column | str, *extra_cols: Column | str) -> Column:
    """Build a struct sort key that orders by ``value`` descending, then ``label`` ascending.

    The struct exposes ``value`` and ``label`` as fields. Null values produce a null key, which
    ``min`` ignores.
    """
    label = F.col(label) if isinstance(label, str) else label
    fields = [
        (-round_for_comparison(value)).alias("order"),
        label.alias("label"),
        value.alias("value"),
    ]
    return F.when(value.isNotNull(), F.struct(*fields, *extra_cols))


def argmax(value: Column, label: Column | str, *extra_cols: Column | str) -> Column:
    """Return the :func:`argmax_key` struct with the highest ``value`` in the group."""
    return F.min(argmax_key(value, label, *extra_cols))


def stack(values: Mapping[str, Column], name_column: str, value_column: str) -> Column:
    """Build a generator expression that unpivots ``values`` into one row per name."""
    pairs = [item for name, value in values.items() for item in (F.lit(name), value)]
    return F.stack(F.lit(len(values)), *pairs).alias(name_column, value_column)


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column in the mapping to its key."""
    return [column.alias(name) for name, column in columns.items()]


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with a logical OR."""
    return reduce(or_, conditions)


def sum_of(columns: Iterable[Column]) -> Column:
    """Sum columns row-wise from left to right, returning null if any of them is null."""
    return reduce(add, columns)
