"""The few NumPy routines that run inside tasks. Each row they get holds arrays of bounded size.

The module is sent to the executors by value, so they need NumPy and Arrow but not this package.
"""

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Columns = dict[str, np.ndarray]


def apply_kernel(
    rows: DataFrame, kernel: Callable[..., Columns], schema: str
) -> DataFrame:
    """Call ``kernel`` with each row's values, arrays as NumPy arrays, and emit what it returns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [kernel(*map(_as_numpy, row)) for row in zip(*batch.columns)]
            if results:
                names = results[0]
                yield pa.record_batch(
                    {n: np.concatenate([r[n] for r in results]) for n in names}
                )

    return rows.mapInArrow(run, schema)


def spanning_links(
    ids: np.ndarray,
    shapes: np.ndarray,
    other_ids: np.ndarray,
    others: np.ndarray,
    radius: float,
) -> Columns:
    """Links that connect the same homes as all pairs within ``radius`` would, one per home."""
    near = squared_distances(shapes, others) <= radius**2
    nodes, roots = [ids[:0]], [ids[:0]]
    unvisited = near.any(axis=1)
    others_unvisited = near.any(axis=0)
    while unvisited.any():
        frontier = np.array([unvisited.argmax()])
        found = []
        while frontier.size:
            unvisited[frontier] = False
            reached = np.flatnonzero(near[frontier].any(axis=0) & others_unvisited)
            others_unvisited[reached] = False
            found += [ids[frontier], other_ids[reached]]
            frontier = np.flatnonzero(near[:, reached].any(axis=1) & unvisited)
        members = np.unique(np.concatenate(found))
        nodes.append(members[1:])
        roots.append(np.full_like(members[1:], members[0]))
    return {"node": np.concatenate(nodes), "root": np.concatenate(roots)}


def nearest(
    ids: np.ndarray,
    shapes: np.ndarray,
    other_ids: np.ndarray,
    others: np.ndarray,
    k: int,
) -> Columns:
    """For each shape, the ``k`` nearest of ``others`` with their exact distances."""
    k = min(k, len(others))
    chosen = np.argpartition(squared_distances(shapes, others), k - 1, axis=1)[:, :k]
    distances = np.linalg.norm(others[chosen] - shapes[:, None], axis=2)
    return {
        "id": np.repeat(ids, k),
        "other_id": other_ids[chosen].ravel(),
        "distance": distances.ravel(),
    }


def clip_outliers(
    key: int, histogram: np.ndarray, sigmas: float, slack: float, max_rounds: int
) -> Columns:
    """Repeatedly discard outliers from one histogram, whose rows are (value, count)."""
    values, counts = histogram.T
    n_values, rounds = counts.sum(), 0
    while rounds < max_rounds:
        deviations = np.abs(values - np.average(values, weights=counts))
        kept = (
            deviations
            <= sigmas * np.sqrt(np.average(deviations**2, weights=counts)) + slack
        )
        if kept.all():
            break
        values = values[kept]
        counts = counts[kept]
        rounds = rounds + 1
    result = {
        "key": key,
        "n_values": int(n_values),
        "n_kept": int(counts.sum()),
        "rounds": np.int32(rounds),
        "mean": np.average(values, weights=counts),
        "min": values.min(),
        "max": values.max(),
    }
    return {name: np.array([value]) for name, value in result.items()}


def level_starts(
    key: int, hourly_kw: np.ndarray, cohorts: np.ndarray, steps_per_hour: int
) -> Columns:
    """Start each cohort, a row of (steps, kW, number), where it meets the lowest load.

    Loads are counted in whole watts, so that rounding noise in their sums cannot decide a tie.
    """
    load = np.repeat(np.rint(hourly_kw * 1000), steps_per_hour)
    plan = []
    for steps, watts, cohort in sorted(
        np.rint(cohorts * (1, 1000, 1)).astype(int).tolist()
    )[::-1]:
        options = np.lib.stride_tricks.sliding_window_view(load, max(steps, 1))
        start = np.lexsort((options.sum(axis=1), options.max(axis=1)))[0]
        load[start : start + steps] += watts
        plan.append((key, steps, cohort, start))
    return dict(zip(("key", "steps", "cohort", "start"), np.array(plan).T))


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Squared Euclidean distances between the rows of two matrices, centred first for accuracy."""
    centre = right.mean(axis=0)
    left, right = left - centre, right - centre
    return (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T


def _as_numpy(cell: pa.Scalar) -> np.ndarray | int | float:
    if not pa.types.is_list(cell.type):
        return cell.as_py()
    if pa.types.is_list(cell.type.value_type):
        return cell.values.flatten().to_numpy().reshape(len(cell), -1)
    return cell.values.to_numpy()
