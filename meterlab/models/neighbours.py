"""Approximate nearest-neighbour search over the load shapes of all homes.

Homes are indexed in layers, each a random 1/16 sample of the one below, and each home's parent is
its nearest neighbour in the layer above. A beam search descends the layers, comparing only the
children of the nearest homes found so far, so the cost per home is logarithmic in the fleet size.
Recall is estimated against an exact search on a sample of homes. If it is below the target, the
results are refined by comparing homes that share a neighbour. If it is still too low, the search
restarts with a wider beam.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlab.functions.rounding import TOLERANCE
from meterlab.models import kernels
from meterlab.models.shapes import PACK, SHAPE, pack_shapes
from meterlab.operators.joins import lookup
from meterlab.operators.ranks import top_n_per_group
from meterlab.runtime import estimate_task_count
from meterlab.schema import METER
from meterlab.sources.scratch import store

BRANCHING = 16
_CALIBRATION_HOMES = 400
_PACK_SIZE = 500
_MATCH_SCHEMA = "id bigint, other_id bigint, distance double"


def find_similar_homes(
    shapes: DataFrame, k: int = 5, target_recall: float = 0.95
) -> DataFrame:
    """Find each home's ``k`` nearest neighbours at about ``target_recall``. Distances are exact."""
    homes = store(shapes)
    # Among duplicate shapes (up to floating-point error), only the lowest ids need be candidates.
    with_dedup_key = homes.withColumn(
        "twins", F.transform(SHAPE, lambda share: F.rint(share * 1e13))
    )
    candidates = store(
        top_n_per_group(with_dedup_key, ["twins"], [F.col(METER)], k + 1).drop("twins")
    )
    n_candidates, min_meter_id = candidates.agg(F.count("*"), F.min(METER)).first()
    layers = _build_layers(candidates, n_candidates, min_meter_id)
    ground_truth = store(_exact_kth_distance(homes, candidates, k))

    for width, beams in _iter_widening_searches(homes, layers, 2 * (k + 1)):
        neighbours = _top_matches(beams.filter(F.col("id") != F.col("other_id")), k)
        is_hit = F.col("distance") <= F.col("reach") + TOLERANCE
        (sample_recall,) = (
            neighbours.join(ground_truth, "id")
            .agg(F.avg(is_hit.cast("double")))
            .first()
        )
        if width >= n_candidates or sample_recall >= target_recall:
            break
    return neighbours.selectExpr(
        f"id AS {METER}", "position", "other_id AS neighbour_id", "distance"
    )


def _iter_widening_searches(
    homes: DataFrame, layers: list[DataFrame], width: int
) -> Iterator[tuple[int, DataFrame]]:
    """Yield (width, matches) after each beam search and its refinement, then double the width."""
    while True:
        beams = _beam_search(homes, layers, width)
        yield width, beams
        symmetric_edges = f"stack(2, id, other_id, other_id, id) AS ({METER}, cell)"
        neighbourhoods = store(beams.selectExpr(symmetric_edges).distinct())
        matches = _search(
            homes.join(neighbourhoods, METER),
            layers[-1].join(neighbourhoods, METER),
            width,
        )
        yield width, store(
            _top_matches(matches.dropDuplicates(["id", "other_id"]), width)
        )
        width *= 2


def _build_layers(
    candidates: DataFrame, n_candidates: int, min_meter_id: int
) -> list[DataFrame]:
    """Build the index layers, from about 8 to 128 homes at the top down to all candidates.

    ``min_meter_id`` is included in every layer.
    """
    depth = round(math.log(max(n_candidates, 1) / (2 * BRANCHING), BRANCHING))
    deduplicated = candidates.filter(F.col("position") == 1)
    sample_hash = F.when(F.col(METER) == min_meter_id, 0).otherwise(
        F.xxhash64(F.lit("layer"), METER)
    )
    samples = [
        deduplicated.filter(sample_hash % BRANCHING**height == 0)
        for height in range(depth, 0, -1)
    ]
    return [layer.drop("position") for layer in (*samples, candidates)]


def _beam_search(homes: DataFrame, layers: list[DataFrame], width: int) -> DataFrame:
    """Descend the layers, keeping each home's ``width`` nearest children of its previous matches."""
    top_layer, *lower_layers = layers
    ids, shapes = _collect_arrays(top_layer)
    kernel = partial(kernels.nearest, other_ids=ids, others=shapes, k=width)
    beams = store(
        _top_matches(
            kernels.apply_kernel(_pack_all_homes(homes), kernel, _MATCH_SCHEMA), width
        )
    )
    for layer in lower_layers:
        probes = beams.selectExpr(f"id AS {METER}", "other_id AS cell", "position")
        children = layer.join(probes.filter(F.col("position") == 1), METER)
        beams = store(
            _top_matches(_search(homes.join(probes, METER), children, width), width)
        )
    return beams


def _search(seekers: DataFrame, members: DataFrame, n: int) -> DataFrame:
    """For each query in ``seekers``, find the ``n`` nearest members per pack of its probed cells.

    Within a cell, every query pack is compared with every member pack (``part``). Pack pairs are
    assigned keys first, so the shapes are co-located in a single shuffle.
    """
    n_packs = F.ceil(F.count("*") / _PACK_SIZE)
    query_pack_counts = seekers.groupBy("cell").agg(n_packs.alias(PACK))
    pack_counts = store(
        query_pack_counts.join(
            members.groupBy("cell").agg(n_packs.alias("part")), "cell"
        )
    )

    def salt_and_replicate(
        homes: DataFrame, side: str, salt_col: str, other_salt_col: str
    ) -> DataFrame:
        return lookup(homes, pack_counts, ["cell"]).select(
            "cell",
            F.pmod(F.xxhash64(METER), salt_col).alias(salt_col),
            F.explode(F.sequence(F.lit(0), F.col(other_salt_col) - 1)).alias(
                other_salt_col
            ),
            F.struct(METER, SHAPE).alias(side),
        )

    sides = ("seeker", "member")
    pair_keys = ("cell", PACK, "part")
    salted = salt_and_replicate(seekers, "seeker", PACK, "part").unionByName(
        salt_and_replicate(members, "member", "part", PACK), allowMissingColumns=True
    )
    arrays = (
        salted.repartition(estimate_task_count(salted), *pair_keys)
        .groupBy(*pair_keys)
        .agg(*(F.sort_array(F.collect_list(side)).alias(side) for side in sides))
        .filter("size(seeker) > 0 AND size(member) > 0")
        .selectExpr(
            *(
                f"{side}.{field} AS {side}_{field}"
                for side in sides
                for field in (METER, SHAPE)
            )
        )
    )
    return kernels.apply_kernel(arrays, partial(kernels.nearest, k=n), _MATCH_SCHEMA)


def _top_matches(matches: DataFrame, n: int) -> DataFrame:
    return top_n_per_group(matches, ["id"], [F.col("distance"), F.col("other_id")], n)


def _exact_kth_distance(homes: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Compute the exact ``k``-th neighbour distance (``reach``) for a deterministic sample."""
    sample = homes.orderBy(F.xxhash64(F.lit("sample"), METER)).limit(_CALIBRATION_HOMES)
    kernel = partial(kernels.nearest, *_collect_arrays(sample), k=k + 1)
    matches = kernels.apply_kernel(_pack_all_homes(candidates), kernel, _MATCH_SCHEMA)
    nearest = _top_matches(matches.filter(F.col("id") != F.col("other_id")), k)
    return nearest.groupBy("id").agg(F.max("distance").alias("reach"))


def _collect_arrays(sample: DataFrame) -> list[np.ndarray]:
    rows = sample.select(METER, SHAPE).collect()
    return [np.array([row[column] for row in rows]) for column in (METER, SHAPE)]


def _pack_all_homes(homes: DataFrame) -> DataFrame:
    bucketed = homes.withColumn(
        "lot", F.pmod(F.hash(METER), F.lit(homes.count() // _PACK_SIZE + 1))
    )
    packs = pack_shapes(bucketed, ["lot"], _PACK_SIZE)
    return packs.repartition(estimate_task_count(packs), "lot", PACK).select(
        "ids", "shapes"
    )
