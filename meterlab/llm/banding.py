"""Generate near-duplicate candidate pairs using MinHash LSH with tensored banding.

Classic banding computes separate minhashes for each hash table. Here each document has a few *half
keys*, and each pair of them forms its key in one table, so 112 minhashes cover 378 tables of eight
minhashes each; see Andoni and Indyk, "Efficient Algorithms for Substring Near Neighbor Problem"
(2006). Documents with the same key form a *bucket*. The full set of pairs in a bucket is never
materialized, regardless of bucket size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlab.llm import batches
from meterlab.llm.batches import Columns
from meterlab.llm.shingles import fold_bitmaps
from meterlab.operators.joins import skew_aware_lookup
from meterlab.sources.scratch import TableWriter

# The half keys unique to a document are tracked in a 64-bit mask.
MAX_HALF_KEYS = 64


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two documents match if the Jaccard similarity of their sets of ``shingle_words``-word shingles
    is at least ``threshold``. A pair exactly at the threshold shares no bucket with probability at
    most ``max_miss``; more similar pairs are missed far less often. A lower threshold requires fewer
    ``minhashes_per_half``. Each tile compares about ``tile_size`` by ``tile_size`` documents.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    minhashes_per_half: int = 4
    max_miss: float = 1e-5
    tile_size: int = 256

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1 and self.max_miss > 0 and self.shingle_words > 0
        ):
            raise ValueError(
                "The threshold must be in (0, 1], and the other settings positive."
            )
        if self.miss_chance(MAX_HALF_KEYS) > self.max_miss:
            raise ValueError("This threshold needs fewer minhashes per half key.")

    @property
    def n_halves(self) -> int:
        """The minimum number of half keys for a false negative rate of at most ``max_miss``."""
        return next(n for n in count(2) if self.miss_chance(n) <= self.max_miss)

    def miss_chance(self, n_halves: int) -> float:
        """Return the probability that a pair at the threshold shares fewer than two half keys."""
        p_match = self.threshold**self.minhashes_per_half
        return (1 - p_match) ** n_halves + n_halves * p_match * (1 - p_match) ** (
            n_halves - 1
        )

    def is_reached(
        self, intersection_size: Column | np.ndarray, union_size: Column | np.ndarray
    ) -> Column | np.ndarray:
        """Check whether Jaccard similarity meets the threshold, using exact integer arithmetic."""
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        return intersection_size * ratio.denominator >= union_size * ratio.numerator


def with_shared_half_keys(docs: DataFrame, materialize: TableWriter) -> DataFrame:
    """Keep documents with at least two non-unique half keys and add their indices as ``shared``."""
    half_keys = docs.select("doc_id", F.posexplode("halves").alias("number", "half"))
    key_counts = half_keys.groupBy("half").agg(
        F.min("doc_id").alias("doc_id"),
        F.min("number").alias("number"),
        F.count("*").alias("n"),
    )
    unique_keys_by_doc = key_counts.filter(F.col("n") == 1).groupBy("doc_id")
    masks = unique_keys_by_doc.agg(
        F.bit_or(F.expr("shiftleft(1L, number)")).alias("lonely")
    )
    masked = docs.join(masks, "doc_id", "left").fillna({"lonely": 0})
    indices = F.sequence(F.lit(0), F.size("halves") - 1)
    shared = F.filter(indices, lambda index: F.getbit("lonely", index) == 0).alias(
        "shared"
    )
    is_candidate = F.size("halves") - F.bit_count("lonely") > 1
    candidates = masked.filter(is_candidate).select(
        "doc_id", "n_shingles", "bitmap", "halves", shared
    )
    return materialize(candidates.distinct())


def pivot_pairs(candidates: DataFrame) -> DataFrame:
    """Pair each bucket member (``node``) with its pivot (``root``) and count tables per pair.

    Buckets are salted. The smallest id in each salted partition is the pivot for its other members,
    and is itself paired with the smallest id in the bucket. Salting limits each window partition to
    about the square root of the total row count.
    """
    n_salts = math.isqrt(candidates.count()) + 1
    members = _explode_buckets(candidates).select(
        "bucket", F.col("doc_id").alias("node")
    )
    salt = F.pmod(F.xxhash64("node"), F.lit(n_salts))
    local_pivots = members.withColumn(
        "head", F.min("node").over(Window.partitionBy("bucket", salt))
    )
    pivot_window = Window.partitionBy(
        "bucket", F.when(F.col("node") != F.col("head"), salt)
    )
    pairs = local_pivots.select("node", F.min("head").over(pivot_window).alias("root"))
    by_pair = pairs.filter(F.col("node") != F.col("root")).groupBy("node", "root")
    return by_pair.agg(F.count("*").alias("promise"))


def find_cross_group_pairs(
    docs: DataFrame, settings: MinHashConfig, materialize: TableWriter
) -> DataFrame:
    """Find pairs from different groups that share a bucket and pass the bitmap filter.

    Buckets with the same second half key and the same largest group are searched together as one
    *grid*, so members of a large group are shuffled once per half key instead of once per table.
    """
    minority = _find_minority_members(docs, materialize)
    half_keys = docs.withColumn("second", F.explode("shared"))
    majority = half_keys.select(
        "doc_id", "second", _grid_key("group"), F.lit(False).alias("is_outsider")
    )
    grids = materialize(minority.select("grid").distinct())
    majority = skew_aware_lookup(majority, grids, ["grid"], "semi", ["doc_id"])
    assignments = majority.unionByName(minority.withColumn("is_outsider", F.lit(True)))
    grid_sizes = assignments.groupBy("grid").agg(
        F.ceil(F.count_if("is_outsider") / settings.tile_size).alias("n_tile_rows"),
        F.ceil(F.count("*") / settings.tile_size).alias("n_tile_columns"),
    )
    members = skew_aware_lookup(
        assignments, materialize(grid_sizes), ["grid"], "inner", ["doc_id"]
    )
    tiles = _split_into_tiles(members.join(docs, "doc_id"))
    screen = partial(_screen_tiles, settings=settings)
    pairs = batches.map_partitions(tiles, screen, "node long, root long, promise long")
    return pairs.groupBy("node", "root").agg(F.min("promise").alias("promise"))


def _explode_buckets(docs: DataFrame) -> DataFrame:
    """Emit one row per pair of shared half keys (``first``, ``second``), with its ``bucket``."""
    first_keys = docs.select("*", F.posexplode("shared").alias("place", "first"))
    later_indices = F.slice("shared", F.col("place") + 2, MAX_HALF_KEYS)
    bucket = F.xxhash64(F.get("halves", "first"), F.get("halves", "second"))
    return first_keys.withColumn("second", F.explode(later_indices)).withColumn(
        "bucket", bucket
    )


def _find_minority_members(docs: DataFrame, materialize: TableWriter) -> DataFrame:
    """Find documents outside their bucket's largest group, with one row per document and grid.

    Buckets with identical members are deduplicated, as only the first table's needs searching.
    """
    members = _explode_buckets(docs)
    group_stats = members.groupBy("bucket", "second", "group").agg(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64("doc_id")).alias("roster")
    )
    buckets = group_stats.groupBy("bucket", "second").agg(
        F.max_by("group", F.struct("n", "group")).alias("largest"),
        F.count("*").alias("n_groups"),
        F.bit_xor("roster").alias("roster"),
    )
    first_bucket = F.min(F.struct("second", "bucket", "largest")).alias("first")
    mixed_buckets = (
        buckets.filter(F.col("n_groups") > 1).groupBy("roster").agg(first_bucket)
    )
    mixed_buckets = materialize(mixed_buckets.select("first.bucket", "first.largest"))
    joined = skew_aware_lookup(members, mixed_buckets, ["bucket"], "inner", ["doc_id"])
    minority = joined.filter(F.col("group") != F.col("largest"))
    return materialize(
        minority.select("doc_id", "second", _grid_key("largest")).distinct()
    )


def _grid_key(group_col: str) -> Column:
    return F.xxhash64(F.get("halves", "second"), group_col).alias("grid")


def _split_into_tiles(members: DataFrame) -> DataFrame:
    """Split each grid (minority members as rows, all members as columns) into tiles."""
    height = F.col("n_tile_rows")
    width = F.col("n_tile_columns")
    row = F.when(F.col("is_outsider"), F.pmod(F.xxhash64("doc_id"), height))
    column = F.pmod(F.xxhash64("doc_id"), width)
    row_tiles = F.coalesce(F.sequence(row * width, (row + 1) * width - 1), F.array())
    column_tiles = F.sequence(column, height * width - 1, width)
    tiled = members.withColumn(
        "tile", F.explode(F.array_union(row_tiles, column_tiles))
    )
    member = F.struct(
        *("doc_id", "group", "n_shingles", "bitmap"),
        F.slice("halves", 1, "second").alias("earlier_halves"),
        F.expr("tile DIV n_tile_columns").eqNullSafe(row).alias("is_row"),
        (F.col("tile") % width == column).alias("is_column"),
    )
    return tiled.groupBy("grid", "second", "tile").agg(
        F.collect_list(member).alias("members")
    )


def _screen_tiles(
    tiles: Iterator[pa.RecordBatch], settings: MinHashConfig
) -> Iterator[Columns]:
    for batch in tiles:
        pairs = [_screen_tile(tile.values, settings) for tile in batch["members"]]
        yield dict(zip(("node", "root", "promise"), np.concatenate(pairs, axis=1)))


def _screen_tile(members: pa.StructArray, settings: MinHashConfig) -> np.ndarray:
    """Return the larger id, smaller id and score of each candidate pair assigned to this tile."""
    ids, group, sizes, is_row, is_column = (
        np.asarray(members.field(name))
        for name in ("doc_id", "group", "n_shingles", "is_row", "is_column")
    )
    rows = np.flatnonzero(is_row)
    columns = np.flatnonzero(is_column)
    bitmaps = fold_bitmaps(members.field("bitmap").to_pylist())
    column_bitmaps = bitmaps[columns]
    size_sums = sizes[rows, None] + sizes[columns]
    hamming_distances = np.empty_like(size_sums)
    for row_distances, bitmap in zip(hamming_distances, bitmaps[rows]):
        row_distances[:] = np.bitwise_count(column_bitmaps ^ bitmap).sum(axis=1)
    is_candidate = settings.is_reached(
        size_sums - hamming_distances, size_sums + hamming_distances
    )
    row_idx, column_idx = np.nonzero(
        is_candidate & (group[rows, None] != group[columns])
    )

    left, right = rows[row_idx], columns[column_idx]
    half_keys = (
        members.field("earlier_halves").flatten().to_numpy().reshape(len(members), -1)
    )
    is_first_collision = (half_keys[left] == half_keys[right]).sum(axis=1) == 1
    pair_ids = np.maximum(ids[left], ids[right]), np.minimum(ids[left], ids[right])
    return np.array([*pair_ids, -hamming_distances[row_idx, column_idx]])[
        :, is_first_collision
    ]
