"""Load shapes: 24 hourly mean powers normalised to sum to 1, capturing timing but not magnitude."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlab.functions.calendar import HOURS_PER_DAY
from meterlab.functions.rounding import round_for_comparison
from meterlab.operators.usage import mean_kw
from meterlab.schema import HOUR, METER

SHAPE = "shape"
PACK = "pack"


def compute_load_shapes(usage: DataFrame, keys: Sequence[str] = (METER,)) -> DataFrame:
    """Compute the ``shape`` of each group with power data for all 24 hours and a positive sum."""
    load_curve = F.sort_array(F.collect_list(F.struct(HOUR, "kw")))["kw"]
    total_kw = F.col("whole")
    return (
        usage.filter(F.col("n_power") > 0)
        .groupBy(*keys, HOUR)
        .agg(mean_kw().alias("kw"))
        .groupBy(*keys)
        .agg(load_curve.alias("curve"), F.sum("kw").alias("whole"))
        .filter(
            (F.size("curve") == HOURS_PER_DAY) & (round_for_comparison(total_kw) > 0)
        )
        .select(*keys, F.transform("curve", lambda kw: kw / total_kw).alias(SHAPE))
    )


def pack_shapes(shapes: DataFrame, keys: Sequence[str], pack_size: int) -> DataFrame:
    """Hash each group's homes into batches (packs) of up to about ``pack_size`` for matrix kernels.

    The result has the ``keys``, which must not be null, the ``pack`` number within the group and
    the arrays ``ids`` and ``shapes``. The input is scanned twice, so pass a materialised DataFrame.
    """
    pack_counts = shapes.groupBy(*keys).agg(
        F.ceil(F.count("*") / pack_size).alias("n_packs")
    )
    return (
        shapes.join(pack_counts, list(keys))
        .withColumn(PACK, F.pmod(F.xxhash64(METER), "n_packs"))
        .repartition(*keys, PACK)
        .groupBy(*keys, PACK)
        .agg(F.sort_array(F.collect_list(F.struct(METER, SHAPE))).alias("homes"))
        .selectExpr(*keys, PACK, f"homes.{METER} AS ids", f"homes.{SHAPE} AS shapes")
    )
