"""Calendar features for linear models."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterlab.functions.calendar import HOURS_PER_DAY, is_weekend

MIDWINTER_DAY = 15
DAYS_PER_YEAR = 365.25
RADIANS_PER_HOUR = 2 * math.pi / HOURS_PER_DAY


def winter_feature(day: str) -> Column:
    """Encode annual seasonality as a cosine: 1 in mid-January, -1 in mid-July."""
    return F.cos(2 * math.pi * (F.dayofyear(day) - MIDWINTER_DAY) / DAYS_PER_YEAR)


def weekend_indicator(day: str) -> Column:
    """Return 1 for Saturday and Sunday, and 0 otherwise."""
    return is_weekend(day).cast("double")


def daily_fourier_terms(hour: str, harmonics: int = 3) -> list[Column]:
    """Encode hour of day as a sine and cosine per harmonic, so hours 23 and 0 are adjacent."""
    angles = [F.col(hour) * (n * RADIANS_PER_HOUR) for n in range(1, harmonics + 1)]
    return [trig_fn(angle) for angle in angles for trig_fn in (F.sin, F.cos)]
