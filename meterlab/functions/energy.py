"""Energy calculations and physical validation rules for one-minute readings."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterlab.functions.aggregates import sum_of
from meterlab.schema import POWER, SUB_METERS, VOLTAGE

MIN_VOLTAGE = 200
MAX_VOLTAGE = 260
RULE_MEASURES = (POWER, VOLTAGE, *SUB_METERS)

# Converts watt-hours consumed in one minute to mean power in kW.
KW_PER_WH = 60 / 1000


def total_wh() -> Column:
    """Return total household consumption for the minute in watt-hours.

    Multiply before dividing: otherwise floating-point error can flip the sign of an unmetered
    remainder that should be zero.
    """
    return F.col(POWER) * 1000 / 60


def submeter_sum_wh() -> Column:
    """Sum the three sub-meters, returning null if any of them is null."""
    return sum_of(F.col(circuit) for circuit in SUB_METERS)


def unmetered_wh() -> Column:
    """Return consumption not covered by the sub-meters. Negative if they exceed the total."""
    return total_wh() - submeter_sum_wh()


def is_complete(measures: Sequence[str]) -> Column:
    """Check whether all ``measures`` are non-null. Gap filling never looks past a complete row."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in measures))


def range_rules() -> dict[str, Column]:
    """Map each range rule to the violating value, or to null if the reading passes."""
    voltage = F.col(VOLTAGE)
    return {
        "voltage_out_of_range": F.when(
            ~voltage.between(MIN_VOLTAGE, MAX_VOLTAGE), voltage
        ),
        "negative_active_power": _negative_or_null(F.col(POWER)),
        "negative_sub_metering": _negative_or_null(F.least(*SUB_METERS)),
    }


def all_rules() -> dict[str, Column]:
    """Return the range rules plus a check that the sub-meter sum does not exceed the total."""
    return {**range_rules(), "parts_exceed_whole": _negative_or_null(unmetered_wh())}


def _negative_or_null(value: Column) -> Column:
    return F.when(value < 0, value)
