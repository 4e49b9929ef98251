"""Single-linkage clustering of each district's homes by load shape.

The result is exact without materialising all pairs in a district. Homes are compared in batches
(packs), and each comparison emits one edge per home instead of one per pair within the radius.

A district that fits in one pack needs a single comparison. Larger districts use a grid index on
the principal components of the shapes, with cells as wide as the radius. Projection never
increases distances, so neighbours lie in the same or adjacent cells. Components are first found
within each cell; two packs are then compared only if they are not already known to belong to the
same component. The cost for a dense cluster of near-identical homes is therefore linear in its
size. Oversized cells are subdivided, along more axes the larger they are, and pairs of packs are
pruned if their bounding boxes are further apart than the radius.
"""

from functools import partial
from itertools import product

from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlab.functions.calendar import HOURS_PER_DAY
from meterlab.functions.rounding import TOLERANCE
from meterlab.models import kernels
from meterlab.models.shapes import PACK, SHAPE, pack_shapes
from meterlab.operators.components import connected_components
from meterlab.operators.joins import get_meter_districts
from meterlab.runtime import materialize, estimate_task_count
from meterlab.schema import DISTRICT, METER

_GRID_AXES = 3
# A known component gets dedicated packs in cells where it fills at least this fraction of a pack.
_DENSE_CELL_RATIO = 0.25


def find_lookalike_groups(
    shapes: DataFrame, meters: DataFrame, radius: float = 0.05, pack_size: int = 1000
) -> DataFrame:
    """Return each home's ``group_id`` (the lowest meter id in its group) and ``group_size``."""
    homes = materialize(shapes.join(get_meter_districts(meters), METER))
    large_districts = (
        homes.groupBy(DISTRICT)
        .count()
        .filter(F.col("count") > pack_size)
        .select(DISTRICT)
    )

    small_district_packs = pack_shapes(
        homes.join(large_districts, DISTRICT, "anti"), [DISTRICT], pack_size
    )
    components = _find_links(_pair_with_self(small_district_packs), radius)
    if not large_districts.isEmpty():
        gridded = materialize(
            _with_cells(homes.join(large_districts, DISTRICT, "semi"), radius)
        )
        components = components.unionByName(
            _find_grid_components(gridded, radius, pack_size)
        )

    grouped = materialize(
        _with_group(homes, components).select(METER, DISTRICT, "group_id")
    )
    group_sizes = grouped.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return grouped.join(group_sizes, "group_id").select(*grouped.columns, "group_size")


def _with_cells(homes: DataFrame, radius: float) -> DataFrame:
    """Rotate shapes onto their principal components, preserving distances, and add ``cell``."""
    vectors = homes.withColumn("vector", array_to_vector(SHAPE))
    pca_model = PCA(k=HOURS_PER_DAY, inputCol="vector", outputCol="axes").fit(vectors)
    rotated = pca_model.transform(vectors).withColumn(SHAPE, vector_to_array("axes"))
    return rotated.select(
        *homes.columns, _grid_cell(_GRID_AXES, radius + TOLERANCE).alias("cell")
    )


def _grid_cell(n_axes: Column | int, width: float) -> Column:
    return F.transform(
        F.slice(SHAPE, 1, n_axes), lambda coordinate: F.floor(coordinate / width)
    )


def _find_grid_components(homes: DataFrame, radius: float, pack_size: int) -> DataFrame:
    cell_components = connected_components(
        _links_inside_cells(homes, radius, pack_size)
    )
    remaining_edges = _links_between_groups(
        _with_group(homes, cell_components), radius, pack_size
    )
    return connected_components(cell_components.unionByName(remaining_edges))


def _links_inside_cells(homes: DataFrame, radius: float, pack_size: int) -> DataFrame:
    """Run a cheap first pass, comparing each pack with its parent in a per-cell binary tree."""
    packs = materialize(pack_shapes(homes, [DISTRICT, "cell"], pack_size))
    children = packs.withColumn(PACK, F.floor(F.col(PACK) / 2))
    return _find_links(
        children.join(_rename_as_other(packs), [DISTRICT, "cell", PACK]), radius
    )


def _links_between_groups(homes: DataFrame, radius: float, pack_size: int) -> DataFrame:
    """Run the exact pass over packs in the same or adjacent cells, skipping same-group pairs."""
    group_keys = [DISTRICT, "cell", "group_id"]
    dense_groups = (
        homes.groupBy(group_keys)
        .count()
        .filter(F.col("count") >= pack_size * _DENSE_CELL_RATIO)
    )
    # Join keys cannot be null, so wrap the dense group's id in an array, empty for all other homes.
    dense_group_key = F.array_compact(
        F.array(F.when(F.col("count").isNotNull(), F.col("group_id")))
    )
    n_axes = F.greatest(F.ceil(F.log2(F.count("*") / pack_size)), F.lit(0)).cast("int")
    cells = homes.groupBy(DISTRICT, "cell").agg(n_axes.alias("n_axes"))
    keyed_homes = materialize(
        homes.join(dense_groups, group_keys, "left")
        .join(cells, [DISTRICT, "cell"])
        .withColumns(
            {
                "crowd": dense_group_key,
                "corner": _grid_cell(F.col("n_axes"), radius / 2),
            }
        )
    )
    pack_keys = [DISTRICT, "cell", "corner", "crowd"]
    packs = pack_shapes(keyed_homes, pack_keys, pack_size)
    packs = materialize(
        packs.withColumns(
            {"key": F.struct(*pack_keys, PACK), "box": _bounding_box("shapes")}
        )
    )

    offsets = F.lit([list(offset) for offset in product((-1, 0, 1), repeat=_GRID_AXES)])
    adjacent_cells = F.transform(
        offsets, lambda offset: F.zip_with("cell", offset, lambda a, b: a + b)
    )
    is_same_group = (F.size("key.crowd") > 0) & (
        F.col("key.crowd") == F.col("other_key.crowd")
    )
    other_packs = packs.selectExpr(
        "key AS other_key", "box AS other_box", DISTRICT, "cell"
    )
    candidate_pairs = (
        packs.select("key", "box", DISTRICT, F.explode(adjacent_cells).alias("cell"))
        .join(other_packs, [DISTRICT, "cell"])
        .filter((F.col("key") <= F.col("other_key")) & ~is_same_group)
        .filter(_box_distance("box", "other_box") <= radius + TOLERANCE)
        .select("key", "other_key")
    )
    pack_arrays = packs.select("key", "ids", "shapes")
    return _find_links(
        candidate_pairs.join(pack_arrays, "key").join(
            _rename_as_other(pack_arrays), "other_key"
        ),
        radius,
    )


def _bounding_box(shapes_col: str) -> Column:
    """Return the minimum and maximum of the shapes along each axis."""

    def axis_bounds(axis: Column) -> Column:
        values = F.transform(shapes_col, lambda shape: shape[axis])
        return F.struct(
            F.array_min(values).alias("low"), F.array_max(values).alias("high")
        )

    return F.transform(F.sequence(F.lit(0), F.lit(HOURS_PER_DAY - 1)), axis_bounds)


def _box_distance(box: str, other_box: str) -> Column:
    gaps = F.zip_with(
        box,
        other_box,
        lambda a, b: F.greatest(a.low - b.high, b.low - a.high, F.lit(0)),
    )
    return F.sqrt(F.aggregate(gaps, F.lit(0.0), lambda acc, gap: acc + gap * gap))


def _rename_as_other(packs: DataFrame) -> DataFrame:
    return packs.withColumnsRenamed(
        {"key": "other_key", "ids": "other_ids", "shapes": "others"}
    )


def _pair_with_self(packs: DataFrame) -> DataFrame:
    return packs.withColumns({"other_ids": F.col("ids"), "others": F.col("shapes")})


def _find_links(pairs: DataFrame, radius: float) -> DataFrame:
    arrays = pairs.select("ids", "shapes", "other_ids", "others")
    repartitioned = arrays.repartition(
        estimate_task_count(pairs), F.col("ids")[0], F.col("other_ids")[0]
    )
    kernel = partial(kernels.spanning_links, radius=radius)
    return kernels.apply_kernel(repartitioned, kernel, "node bigint, root bigint")


def _with_group(homes: DataFrame, components: DataFrame) -> DataFrame:
    joined = homes.join(components.withColumnRenamed("node", METER), METER, "left")
    return joined.withColumn("group_id", F.coalesce("root", METER)).drop("root")
