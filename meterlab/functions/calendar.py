"""Date and time expressions for timezone-naive (wall-clock) timestamps.

Readings have no time zone. This module avoids ``date_trunc``, ``unix_micros`` and ``timestampdiff``
because they convert through the session time zone and shift timestamps at DST transitions.
"""

import re
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

HOURS_PER_DAY = 24
MINUTES_PER_DAY = 1440
MONTH_PATTERN = "[0-9]{4}-(0[1-9]|1[0-2])"


@dataclass(frozen=True)
class Period:
    """A wall-clock time range from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: datetime
    end: datetime

    @classmethod
    def year(cls, year: int) -> "Period":
        """Return the period for a calendar year."""
        return cls(datetime(year, 1, 1), datetime(year + 1, 1, 1))

    @classmethod
    def month(cls, year_month: str) -> "Period":
        """Return the period for a calendar month given as ``YYYY-MM``."""
        year, month = map(int, parse_month(year_month).split("-"))
        return cls(
            datetime(year, month, 1), datetime(year + month // 12, month % 12 + 1, 1)
        )

    def holds(self, moment: Column) -> Column:
        """Check whether a timestamp is in the period. Supports Parquet predicate pushdown."""
        return (moment >= wall_clock(self.start)) & (moment < wall_clock(self.end))


def wall_clock(moment: datetime) -> Column:
    """Convert a naive Python datetime to a ``timestamp_ntz`` literal."""
    return F.lit(moment.isoformat()).cast("timestamp_ntz")


def month_start(moment: Column | str) -> Column:
    """Return the first day of the month, a much cheaper grouping key than the month label."""
    return F.trunc(F.to_date(moment), "month")


def month_label(moment: Column | str) -> Column:
    """Format the month as ``YYYY-MM`` by concatenation, which is faster than a date formatter."""
    return F.concat(
        F.lpad(F.year(moment), 4, "0"), F.lit("-"), F.lpad(F.month(moment), 2, "0")
    )


def parse_month(text: str) -> str:
    """Validate a ``YYYY-MM`` string and return it with surrounding spaces stripped."""
    month = text.strip(" ")
    if not re.fullmatch(MONTH_PATTERN, month):
        raise ValueError(f"Expected a month as YYYY-MM, got {text!r}.")
    return month


def is_weekend(moment: Column | str) -> Column:
    """Check whether a timestamp falls on a Saturday or Sunday."""
    return F.weekday(moment) >= 5


def day_type(moment: Column | str) -> Column:
    """Classify a timestamp as ``weekend`` or ``weekday``."""
    return F.when(is_weekend(moment), "weekend").otherwise("weekday")


def hour_start(date_col: str, hour_col: str) -> Column:
    """Build the start-of-hour timestamp from date and hour columns."""
    return F.col(date_col).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.col(hour_col)
    )


def time_slot(moment: Column | str, minutes: int) -> Column:
    """Return the index of the ``minutes``-wide time bucket for ``moment``, from the Unix epoch."""
    epoch_day = F.unix_date(F.to_date(moment)).cast("long")
    if minutes == MINUTES_PER_DAY:
        return epoch_day
    return F.floor(
        (epoch_day * MINUTES_PER_DAY + F.hour(moment) * 60 + F.minute(moment)) / minutes
    )


def interval_seconds(interval: Column) -> Column:
    """Convert an interval to fractional seconds."""
    return interval.cast("decimal(18, 6)").cast("double")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the time from ``start`` to ``end`` in fractional seconds."""
    return interval_seconds(end - start)
