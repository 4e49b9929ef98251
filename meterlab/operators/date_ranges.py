"""Date range selection for dashboard panels, either fleet-wide or per request."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from typing import ClassVar, Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlab.functions.aggregates import null_unless
from meterlab.functions.calendar import month_start
from meterlab.functions.tariffs import STANDARD_TARIFF, TARIFF_COLUMNS, Tariff
from meterlab.operators.joins import salted_join
from meterlab.schema import DAY, METER, MONTH

DEFAULT_START = date(2008, 1, 1)
DEFAULT_END = date(2008, 12, 31)

# Maps each fact column to its aggregate function: F.sum, F.min or F.max.
FactAggregations = Mapping[str, Callable[[Column | str], Column]]


class Selection(Protocol):
    """A set of queries, each with one meter, one inclusive date range and one tariff."""

    keys: ClassVar[tuple[str, ...]]
    tariff: Tariff

    def combine(
        self, daily: DataFrame, facts: FactAggregations, by: Sequence[str] = ()
    ) -> DataFrame:
        """Aggregate daily ``facts`` over each query's date range, grouped by the ``by`` columns.

        If ``by`` is empty, a query that matches no days still returns one row with null facts.
        """

    def days(self, daily: DataFrame) -> DataFrame:
        """Return the ``daily`` rows in each query's range, with the query keys and ``end_date``."""


@dataclass(frozen=True)
class FleetRange:
    """A selection that applies the same date range and tariff to every meter."""

    start: date = DEFAULT_START
    end: date = DEFAULT_END
    tariff: Tariff = STANDARD_TARIFF
    keys: ClassVar[tuple[str, ...]] = (METER,)

    def combine(
        self, daily: DataFrame, facts: FactAggregations, by: Sequence[str] = ()
    ) -> DataFrame:
        in_range = F.col(DAY).between(self.start, self.end)
        rows = daily.filter(in_range) if by else daily
        return rows.groupBy(METER, *by).agg(
            *(
                agg_func(null_unless(name, in_range)).alias(name)
                for name, agg_func in facts.items()
            )
        )

    def days(self, daily: DataFrame) -> DataFrame:
        selected = daily.filter(F.col(DAY).between(self.start, self.end))
        return selected.withColumn("end_date", F.lit(self.end))


class RequestRanges:
    """A table of requests, each with its own meter, date range and tariff.

    A request with either date missing uses the default range; a reversed range matches no days.

    Joining on meter alone would pair every request for a hot meter with all of its days in a
    single task. Instead, daily rows are pre-aggregated into calendar *tiles* (years, months and
    days), each range is decomposed into the fewest tiles, and the two are equi-joined on meter and
    tile. A multi-year range needs only a few dozen lookups.
    """

    keys: ClassVar[tuple[str, ...]] = ("request_id", METER)

    def __init__(self, requests: DataFrame) -> None:
        missing_date = F.col("start_date").isNull() | F.col("end_date").isNull()
        self.tariff = Tariff.from_columns()
        self._requests = requests.withColumns(
            {
                "start_date": F.when(missing_date, DEFAULT_START).otherwise(
                    F.col("start_date")
                ),
                "end_date": F.when(missing_date, DEFAULT_END).otherwise(
                    F.col("end_date")
                ),
            }
        )

    def combine(
        self, daily: DataFrame, facts: FactAggregations, by: Sequence[str] = ()
    ) -> DataFrame:
        agg_exprs = [agg_func(name).alias(name) for name, agg_func in facts.items()]
        enclosing_tiles = F.array(
            *(_period_bounds(F.col(DAY), unit) for unit in _PERIOD_UNITS)
        )
        tiles = (
            daily.select("*", F.inline(enclosing_tiles))
            .groupBy(METER, "tile_start", "tile_end", *by)
            .agg(*agg_exprs)
        )
        join_keys = [METER, "tile_start", "tile_end"]
        how = "inner" if by else "left"
        joined = salted_join(self._cover(), tiles, join_keys, how, spread_by=self.keys)
        return joined.groupBy(*self.keys, *TARIFF_COLUMNS, *by).agg(*agg_exprs)

    def days(self, daily: DataFrame) -> DataFrame:
        months = _period_starts_in_range(
            F.col("start_date"), F.col("end_date"), "month"
        )
        request_months = self._requests.withColumn(MONTH, F.explode(months))
        keyed_daily = daily.withColumn(MONTH, month_start(DAY))
        joined = salted_join(
            request_months, keyed_daily, [METER, MONTH], "inner", spread_by=self.keys
        )
        return joined.filter(F.col(DAY).between(F.col("start_date"), F.col("end_date")))

    def _cover(self) -> DataFrame:
        """Explode requests to one row per tile; a reversed range keeps one row matching no tile.

        Each range is split into whole years, then the remainder into whole months, then days.
        """
        start = F.col("tile_start")
        end = F.col("tile_end")
        is_whole = F.col("is_whole")
        segments = self._requests.withColumns(
            {"tile_start": F.col("start_date"), "tile_end": F.col("end_date")}
        ).withColumn("is_whole", F.lit(False))
        for unit in _PERIOD_UNITS:
            split_points = F.when(~is_whole, _period_starts_in_range(start, end, unit))
            tile = _period_bounds(F.col("cut"), unit)
            # Segments that are not split have null tile bounds, which greatest() and least() skip.
            is_contained = (tile["tile_start"] >= start) & (tile["tile_end"] <= end)
            segments = segments.withColumn(
                "cut", F.explode_outer(split_points)
            ).withColumns(
                {
                    "tile_start": F.greatest(start, tile["tile_start"]),
                    "tile_end": F.least(end, tile["tile_end"]),
                    "is_whole": F.coalesce(is_contained, is_whole),
                }
            )
        return segments


_PERIOD_UNITS = ("year", "month", "day")


def _period_start(day: Column, unit: str) -> Column:
    return day if unit == "day" else F.trunc(day, unit)


def _period_bounds(day: Column, unit: str) -> Column:
    """Return the first and last date of the year, month or day that contains ``day``."""
    start = _period_start(day, unit)
    end = F.date_sub(start + F.expr(f"INTERVAL 1 {unit}"), 1)
    return F.struct(start.alias("tile_start"), end.alias("tile_end"))


def _period_starts_in_range(start_date: Column, end_date: Column, unit: str) -> Column:
    """Return the start of each year, month or day overlapping a range, or null if it is reversed."""
    starts = F.sequence(
        _period_start(start_date, unit), end_date, F.expr(f"INTERVAL 1 {unit}")
    )
    return F.when(start_date <= end_date, starts)
