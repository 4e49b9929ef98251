"""Rounding and comparison helpers that are independent of floating-point summation order.

Energy is power divided by 60, so exact rounding ties are common, and a distributed sum can fall
slightly above or below a tie depending on partitioning. Values within ``TOLERANCE`` of a tie are
treated as exact ties.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

TOLERANCE = 1e-9


def round_half_even(value: Column, decimals: int) -> Column:
    """Round to ``decimals`` places, with ties to even."""
    scale = 10.0**decimals
    # Small negative values round to -0.0; adding zero normalises that to 0.0.
    return F.rint(_scale_and_snap_to_half(value, scale)) / scale + 0.0


def round_half_away(value: Column, decimals: int) -> Column:
    """Round to ``decimals`` places, with ties away from zero."""
    scale = 10.0**decimals
    return F.round(_scale_and_snap_to_half(value, scale)) / scale


def round_for_comparison(value: Column) -> Column:
    """Round to nine decimal places for ranking and comparisons with zero."""
    return F.rint(value * 1e9) / 1e9


def _scale_and_snap_to_half(value: Column, scale: float) -> Column:
    scaled = value * scale
    nearest_half = F.rint(scaled * 2) / 2
    return F.when(
        F.abs(scaled - nearest_half) <= TOLERANCE * scale, nearest_half
    ).otherwise(scaled)
