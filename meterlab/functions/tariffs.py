"""Electricity tariffs and pricing expressions."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterlab.schema import HOUR

TARIFF_COLUMNS = ("peak_rate", "off_peak_rate", "peak_start", "peak_end")


@dataclass(frozen=True)
class Tariff:
    """A time-of-use tariff with a flat rate for comparison. Rates are in EUR per kWh.

    Peak hours run daily from ``peak_start`` (inclusive) to ``peak_end`` (exclusive). They do not
    wrap past midnight: if ``peak_start >= peak_end``, there are no peak hours. Each time-of-use
    field accepts a constant or a column of per-row values.
    """

    peak_rate: float | Column = 0.20
    off_peak_rate: float | Column = 0.12
    peak_start: int | Column = 6
    peak_end: int | Column = 22
    flat_rate: float = 0.18

    @classmethod
    def from_columns(cls) -> "Tariff":
        """Build a per-row tariff from ``TARIFF_COLUMNS``."""
        return cls(*(F.col(name) for name in TARIFF_COLUMNS))

    def is_peak(self, hour: Column | str = HOUR) -> Column:
        """Check whether an hour of the day is charged at the peak rate."""
        hour = F.col(hour) if isinstance(hour, str) else hour
        return (hour >= self.peak_start) & (hour < self.peak_end)

    def rate(self, hour: Column | str = HOUR) -> Column:
        """Return the price per kWh for an hour of the day."""
        return F.when(self.is_peak(hour), self.peak_rate).otherwise(self.off_peak_rate)

    def cost(self, peak_kwh: Column, offpeak_kwh: Column) -> Column:
        """Compute the total time-of-use cost of peak and off-peak consumption."""
        return peak_kwh * self.peak_rate + offpeak_kwh * self.off_peak_rate

    def saving(self, shifted_kwh: Column) -> Column:
        """Compute the savings from shifting consumption from peak to off-peak hours."""
        return shifted_kwh * (self.peak_rate - self.off_peak_rate)


STANDARD_TARIFF = Tariff()
