"""K-means clustering of daily load shapes, with fixed initial centres so runs are comparable."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlab.functions.calendar import HOURS_PER_DAY
from meterlab.functions.rounding import round_for_comparison
from meterlab.models.shapes import SHAPE
from meterlab.runtime import materialize


@dataclass(frozen=True)
class Clustering:
    """K-means result: each shape's ``cluster`` and ``distance``, and centres in cluster order."""

    assignments: DataFrame
    centres: list[list[float]]


def cluster_shapes(shapes: DataFrame, k: int = 4, iterations: int = 10) -> Clustering:
    """Run Lloyd's algorithm from ``k`` initial centres, each uniform over 1/k of the day.

    Each iteration computes the ``k`` new centres in one aggregation. An empty cluster keeps its
    centre, and distance ties go to the lowest cluster index.
    """
    if HOURS_PER_DAY % k:
        raise ValueError(f"The starting centres need k to divide {HOURS_PER_DAY}.")
    width = HOURS_PER_DAY // k
    centres = [
        [
            1 / width if hour // width == cluster else 0.0
            for hour in range(HOURS_PER_DAY)
        ]
        for cluster in range(k)
    ]
    shapes = materialize(shapes)
    mean_shape = F.array(
        *(F.expr(f"avg({SHAPE}[{hour}])") for hour in range(HOURS_PER_DAY))
    )
    for _ in range(iterations):
        means = dict(
            shapes.groupBy(_nearest_centre(centres)["cluster"])
            .agg(mean_shape)
            .collect()
        )
        new_centres = [
            means.get(cluster, centre) for cluster, centre in enumerate(centres)
        ]
        if new_centres == centres:
            break
        centres = new_centres
    assigned = shapes.withColumn("nearest", _nearest_centre(centres))
    keys = shapes.drop(SHAPE).columns
    return Clustering(
        assigned.select(*keys, "nearest.cluster", "nearest.distance"), centres
    )


def _nearest_centre(centres: Sequence[Sequence[float]]) -> Column:
    """Return a struct with the nearest centre's ``cluster`` index and ``distance``."""

    def make_candidate(distance: Column, cluster: Column) -> Column:
        sort_key = round_for_comparison(distance).alias("order")
        return F.struct(sort_key, cluster.alias("cluster"), distance.alias("distance"))

    return F.array_min(
        F.transform(F.array(*map(_distance_to, centres)), make_candidate)
    )


def _distance_to(centre: Sequence[float]) -> Column:
    literals = ", ".join(f"{share!r}D" for share in centre)
    diffs = f"zip_with({SHAPE}, array({literals}), (own, central) -> own - central)"
    return F.expr(f"sqrt(aggregate({diffs}, 0D, (so_far, gap) -> so_far + gap * gap))")
