"""Exact near-duplicate detection for embeddings by cosine similarity, using int8 quantisation.

Each unit vector ``u`` is quantised to int8 codes ``q`` and a scale ``s``, with quantisation error
``e = |u - s q|``. By the Cauchy-Schwarz inequality, the cosine similarity of two vectors is within
``e1 + e2 + e1 e2`` of ``s1 s2 (q1 . q2)``. Vectors are hash-partitioned into tiles. A first pass
compares every pair of tiles using only the codes and returns the candidate vectors that the bound
cannot rule out. Only those are shuffled at full precision, and only to the relevant tile pairs,
where similarities within the error bound of the threshold are recomputed in double precision.

Identical vectors are deduplicated first, and tasks return edge counts and a spanning forest instead
of pairs, so large components do not inflate the row count. The number of tile products is still
quadratic in the number of distinct vectors.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, fields
from functools import partial
from itertools import combinations_with_replacement, product
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlab.llm import batches, groups
from meterlab.llm.batches import Columns
from meterlab.operators.joins import skew_aware_lookup
from meterlab.sources.scratch import TableWriter, store, temporary_tables

MAX_CODE = 127
# Generous safety margin for floating-point rounding when computing the error bounds.
_TOLERANCE = 1e-6
_ROWS_PER_MATMUL = 1024
_COMPONENTS_PER_RECHECK = 2**20
_TILE_SCHEMA = (
    "shard long, dimension int, "
    "ids binary, copies binary, codes binary, scales binary, errors binary, components binary"
)


def find_near_duplicate_vectors(
    embeddings: DataFrame, threshold: float = 0.95, components_per_tile: int = 2**21
) -> DataFrame:
    """Cluster rows (``vec_id``, ``embedding``) whose cosine similarity is at least ``threshold``.

    Returns, for each row, ``vec_id``, its match count ``n_links``, the smallest id in its connected
    component as ``component_id``, and ``kept``, which is true for that smallest id. Rows with no id,
    or whose vector is null, empty, zero or has a null or non-finite element, match nothing and are
    kept. Vectors of different dimensions never match. Identical vectors always match, including
    duplicate rows, and rows sharing an id may be treated as one item. Empty input returns no rows.
    """
    if threshold > 1:
        raise ValueError("A cosine is at most 1.")
    is_float32 = embeddings.select("embedding").dtypes[0][1] == "array<float>"
    dtype, element_type = (
        (np.float32, "float") if is_float32 else (np.float64, "double")
    )
    rows = embeddings.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast(f"array<{element_type}>")
    ).withColumn("digest", _digest())

    with temporary_tables(embeddings.sparkSession) as materialize:
        by_vector = rows.dropna(subset="digest").groupBy("digest")
        representative = F.min("vec_id").alias("node"), F.first("embedding").alias(
            "embedding"
        )
        vectors = materialize(
            by_vector.agg(*representative, F.count("*").alias("n_copies"))
        )
        edges = materialize(
            _search(vectors, threshold, components_per_tile, dtype, materialize)
        )

        degrees = edges.groupBy("node").agg(F.sum("n_links").alias("n_others"))
        with_degrees = vectors.join(degrees, "node", "left").fillna({"n_others": 0})
        n_links = (F.col("n_others") + F.col("n_copies") - 1).alias("n_links")
        roots = groups.find_roots(edges)
        grouped = groups.with_root(
            with_degrees, roots, "node", "component_id", spread_by="digest"
        )
        lookup = store(grouped.select("digest", n_links, "component_id"))

    members = skew_aware_lookup(
        rows.drop("embedding"), lookup, ["digest"], "left", ["vec_id"]
    )
    component_id = F.coalesce("component_id", "vec_id")
    return members.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


@dataclass(frozen=True)
class Tile:
    """Vectors of equal dimension, with their int8 codes, scales and quantisation errors."""

    ids: np.ndarray
    copies: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray
    components: np.ndarray

    @classmethod
    def quantise(
        cls, ids: np.ndarray, copies: np.ndarray, components: np.ndarray
    ) -> Self:
        """Quantise finite, non-zero vectors into a tile; ``copies`` counts their occurrences."""
        unit_vectors = _rescale_components(components)
        unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
        scales = np.abs(unit_vectors).max(axis=1) / MAX_CODE
        codes = np.rint(unit_vectors / scales[:, None]).astype(np.int8)
        errors = (
            np.linalg.norm(unit_vectors - scales[:, None] * codes, axis=1) + _TOLERANCE
        )
        return cls(ids, copies, codes, scales, errors, components)

    @classmethod
    def from_blocks(
        cls, blocks: pa.Table, dimension: int, dtype: type[np.floating]
    ) -> Self:
        """Unpack the vectors of the given dimension. The blocks' ``components`` may be empty."""
        read_field = partial(
            batches.field, blocks.filter(pc.equal(blocks["dimension"], dimension))
        )
        ids = read_field("ids", np.int64)
        return cls(
            ids,
            read_field("copies", np.int64),
            read_field("codes", np.int8).reshape(-1, dimension),
            read_field("scales", np.float64),
            read_field("errors", np.float64),
            read_field("components", dtype).reshape(len(ids), -1),
        )

    def parts(self) -> list[Self]:
        """Split the tile into slices whose pairwise matrix products fit in the CPU cache."""
        starts = range(0, len(self.ids), _ROWS_PER_MATMUL)
        return [self[start : start + _ROWS_PER_MATMUL] for start in starts]

    def __getitem__(self, rows: slice) -> Self:
        return type(self)(*(getattr(self, field.name)[rows] for field in fields(self)))


def find_similar_pairs(
    left: Tile, right: Tile, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the left and right indices of pairs with cosine similarity at least ``threshold``."""
    products, cutoffs = _quantised_dot_products(left, right, threshold)
    candidates = np.flatnonzero(products >= cutoffs[:, None])
    rows, columns = np.divmod(candidates, len(right.ids))

    margins = products[rows, columns] * left.scales[rows] - threshold
    bounds = _error_bound(left.errors[rows], right.errors[columns])
    is_match = margins > bounds
    borderline = np.flatnonzero(np.abs(margins) <= bounds)
    n_chunks = len(borderline) * left.codes.shape[1] // _COMPONENTS_PER_RECHECK + 1
    for pairs in np.array_split(borderline, n_chunks):
        cosines = _cosines(
            left.components[rows[pairs]], right.components[columns[pairs]]
        )
        is_match[pairs] = cosines >= threshold
    return rows[is_match], columns[is_match]


def _digest() -> Column:
    """Return a 128-bit hash of the embedding, or null if the id is null or the vector invalid."""
    is_finite = F.forall("embedding", lambda component: F.abs(component) < math.inf)
    is_nonzero = F.exists("embedding", lambda component: component != 0)
    hashes = F.struct(*(F.xxhash64(F.lit(seed), "embedding") for seed in range(2)))
    return F.when(F.col("vec_id").isNotNull() & is_finite & is_nonzero, hashes)


def _search(
    vectors: DataFrame,
    threshold: float,
    components_per_tile: int,
    dtype: type[np.floating],
    materialize: TableWriter,
) -> DataFrame:
    """Prefilter all tile pairs of the materialized vectors by int8 codes, then verify candidates."""
    n_components = vectors.agg(F.sum(F.size("embedding"))).first()[0] or 0
    n_cores = vectors.sparkSession.sparkContext.defaultParallelism
    n_tiles = max(
        math.isqrt(2 * n_cores), math.ceil(n_components / components_per_tile)
    )
    tile_id = F.pmod(F.xxhash64("node"), F.lit(n_tiles))

    def build_blocks(rows: DataFrame, shard: Column) -> DataFrame:
        quantise = partial(_quantise, dtype=dtype)
        quantised = batches.map_partitions(
            rows.withColumn("shard", shard), quantise, _TILE_SCHEMA
        )
        return quantised.withColumn("tile", F.col("shard") % n_tiles)

    def compare_tiles(
        tiles: DataFrame, compare: Callable[..., Columns], schema: str
    ) -> DataFrame:
        low = F.least("tile", "partner")
        high = F.greatest("tile", "partner")
        tile_pairs = tiles.withColumn("shard", F.shiftright(high * (high + 1), 1) + low)
        reduce = partial(compare, threshold=threshold, dtype=dtype)
        return batches.reduce_shards(
            tile_pairs, n_tiles * (n_tiles + 1) // 2, reduce, schema
        )

    codes = build_blocks(vectors, tile_id).withColumn("components", F.lit(b""))
    codes = codes.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), F.lit(n_tiles - 1)))
    )
    by_node = compare_tiles(codes, _screen_tiles, "node long, partner long").groupBy(
        "node"
    )
    candidates = vectors.join(
        materialize(by_node.agg(F.collect_set("partner").alias("partner"))), "node"
    )
    exploded = candidates.withColumn("partner", F.explode("partner"))
    full_precision = build_blocks(exploded, F.col("partner") * n_tiles + tile_id)
    full_precision = full_precision.withColumn(
        "partner", F.expr(f"shard DIV {n_tiles}")
    )
    return compare_tiles(
        full_precision, _link_tiles, "node long, root long, n_links long"
    )


def _quantised_dot_products(
    left: Tile, right: Tile, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the codes' dot products times ``right.scales``, and each row's candidate cutoff."""
    # Floats sum small integers exactly and, unlike integer types, have fast matrix multiplication.
    exact_dtype = (
        np.float32 if left.codes.shape[1] * MAX_CODE**2 < 2**24 else np.float64
    )
    products = left.codes.astype(exact_dtype) @ right.codes.astype(exact_dtype).T
    products *= right.scales.astype(exact_dtype)
    cutoffs = (threshold - _error_bound(left.errors, right.errors.max())) / left.scales
    return products, cutoffs.astype(exact_dtype)


def _error_bound(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left + right + left * right


def _cosines(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    left = _rescale_components(left)
    right = _rescale_components(right)
    return np.vecdot(left, right) / np.sqrt(
        np.vecdot(left, left) * np.vecdot(right, right)
    )


def _rescale_components(components: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale losslessly by a power of two to keep squared values in range."""
    _, exponents = np.frexp(np.abs(components).max(axis=1, keepdims=True))
    return np.ldexp(components.astype(np.float64), -exponents)


def _quantise(
    rows: Iterator[pa.RecordBatch], dtype: type[np.floating]
) -> Iterator[Columns]:
    for batch in rows:
        lengths = batch["embedding"].value_lengths()
        for dimension in lengths.unique().to_pylist():
            subset = batch.filter(pc.equal(lengths, dimension))
            components = np.asarray(subset["embedding"].flatten(), dtype).reshape(
                -1, dimension
            )
            tile = Tile.quantise(
                subset["node"].to_numpy(), subset["n_copies"].to_numpy(), components
            )
            blocks = batches.to_blocks(subset["shard"].to_numpy(), **vars(tile))
            yield {**blocks, "dimension": np.full(len(blocks["shard"]), dimension)}


def _iter_tile_pairs(
    blocks: pa.Table, dtype: type[np.floating]
) -> Iterator[tuple[Tile, Tile]]:
    """Yield all slice pairs across two tiles, or each unordered pair once within a single tile."""
    lower = blocks.filter(pc.less_equal(blocks["tile"], blocks["partner"]))
    upper = blocks.filter(pc.greater_equal(blocks["tile"], blocks["partner"]))
    is_same_tile = len(lower) == len(upper) == len(blocks)
    for dimension in set(lower["dimension"].to_pylist()) & set(
        upper["dimension"].to_pylist()
    ):
        parts = Tile.from_blocks(lower, dimension, dtype).parts()
        if is_same_tile:
            yield from combinations_with_replacement(parts, 2)
        else:
            yield from product(parts, Tile.from_blocks(upper, dimension, dtype).parts())


def _screen_tiles(
    blocks: pa.Table, threshold: float, dtype: type[np.floating]
) -> Columns:
    """Return each candidate vector in a tile pair, with the tile that may contain its match."""
    low, high = sorted(blocks[side][0].as_py() for side in ("tile", "partner"))
    nodes = np.unique(batches.field(blocks, "ids", np.int64))
    is_candidate = np.zeros((2, len(nodes)), bool)
    for left, right in _iter_tile_pairs(blocks, dtype):
        products, cutoffs = _quantised_dot_products(left, right, threshold)
        if left is right:
            np.fill_diagonal(products, -np.inf)
        rows = np.flatnonzero(products.max(axis=1) >= cutoffs)
        columns = (products[rows] >= cutoffs[rows, None]).any(axis=0)
        is_candidate[0, nodes.searchsorted(left.ids[rows])] = True
        is_candidate[1, nodes.searchsorted(right.ids[columns])] = True
    is_upper, candidates = np.nonzero(is_candidate)
    return {"node": nodes[candidates], "partner": np.where(is_upper, low, high)}


def _link_tiles(
    blocks: pa.Table, threshold: float, dtype: type[np.floating]
) -> Columns:
    """Return each matched vector in a tile pair, with its match count and local component root."""
    nodes = np.unique(batches.field(blocks, "ids", np.int64))
    roots = np.arange(len(nodes))
    n_links = np.zeros(len(nodes), np.int64)
    for left, right in _iter_tile_pairs(blocks, dtype):
        rows, columns = find_similar_pairs(left, right, threshold)
        src = nodes.searchsorted(left.ids)[rows]
        dst = nodes.searchsorted(right.ids)[columns]
        is_new_edge = src < dst if left is right else src != dst
        np.add.at(n_links, src, right.copies[columns] * is_new_edge)
        np.add.at(n_links, dst, left.copies[rows] * is_new_edge)
        groups.union_groups(roots, src, dst)

    has_match = n_links > 0
    return {
        "node": nodes[has_match],
        "root": nodes[roots[has_match]],
        "n_links": n_links[has_match],
    }
