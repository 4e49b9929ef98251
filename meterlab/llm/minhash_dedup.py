"""Near-duplicate detection using MinHash LSH candidates from ``banding`` and exact verification.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Half keys that occur in only one document are dropped, so unique documents enter no LSH table.
3. Each member of a bucket is compared with a single pivot, so connecting a group of any size takes
   a linear number of comparisons.
4. If a bucket still spans several groups, all members outside its largest group are compared with
   all other members, in tiles of bounded size. A task emits a pair only if it passes an exact
   filter, and only from the first LSH table in which it collides.

Every pair that shares a bucket is therefore either pruned, verified on its full shingle sets, or
connected transitively. No candidates are lost to a size cap.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlab.llm import arrays, banding, batches, groups
from meterlab.llm.banding import MinHashConfig
from meterlab.llm.batches import Columns
from meterlab.llm.shingles import ShingleSets
from meterlab.llm.texts import doc_id, select_ids_and_texts, text_or_empty
from meterlab.operators.joins import (
    skew_aware_lookup,
    is_broadcastable,
    lookup,
    salted_join,
)
from meterlab.sources.scratch import TableWriter, store, temporary_tables

_SIGNATURE_SCHEMA = "n_shingles long, digest binary, halves array<long>, bitmap binary"


def find_near_duplicate_groups(
    docs: DataFrame, settings: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Label each row with ``component_id``, the smallest ``doc_id`` in its connected component.

    Also returns ``doc_id``, ``n_shingles`` and ``kept``, which is true for that smallest id. Rows
    with a null id, null text or no words never match and are kept. A text shorter than a shingle
    counts as one shingle, and long texts are not truncated. The similarity threshold is inclusive.
    Rows with the same id are treated as one document. Empty input returns no rows.
    """
    texts = select_ids_and_texts(docs)
    with temporary_tables(docs.sparkSession) as materialize:
        signatures = batches.measure_texts(
            texts, partial(_compute_signatures, settings=settings), _SIGNATURE_SCHEMA
        )
        is_eligible = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
        signatures = materialize(
            signatures.withColumn("digest", F.when(is_eligible, F.col("digest")))
        )

        by_digest = signatures.filter(is_eligible).groupBy("digest")
        digest_groups = by_digest.agg(
            F.min("doc_id").alias("original"), F.count("*").alias("n_rows")
        )
        duplicate_digests = materialize(
            digest_groups.filter(F.col("n_rows") > 1).drop("n_rows")
        )
        members = skew_aware_lookup(
            signatures, duplicate_digests, ["digest"], "left", ["doc_id"]
        )
        members = members.withColumn("original", F.coalesce("original", "doc_id"))
        representatives = members.filter(
            is_eligible & (F.col("doc_id") == F.col("original"))
        )

        roots = _find_groups(
            texts,
            banding.with_shared_half_keys(representatives, materialize),
            settings,
            materialize,
        )
        components = groups.with_root(
            members, roots, "original", "component_id", spread_by="doc_id"
        )
        is_kept = F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
        return store(components.select("doc_id", "n_shingles", "component_id", is_kept))


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep one row, with all its columns, per group from :func:`find_near_duplicate_groups`.

    If several rows have the kept id, one with the smallest text is chosen. Null-id rows are all kept.
    """
    by_id = (
        find_near_duplicate_groups(docs, settings)
        .dropna(subset="doc_id")
        .groupBy("doc_id")
    )
    id_stats = by_id.agg(F.bool_or("kept").alias("kept"), F.count("*").alias("n_rows"))
    duplicate_ids = store(id_stats.filter(~F.col("kept") | (F.col("n_rows") > 1)))
    rows = docs.select(doc_id().alias("doc_id"), F.struct("*").alias("row"))
    unique_rows = lookup(rows, duplicate_ids, ["doc_id"], "anti")
    shared_id_rows = lookup(
        rows, duplicate_ids.filter("kept"), ["doc_id"], "semi"
    ).select("*", "row.text")
    deduplicated = shared_id_rows.groupBy("doc_id").agg(
        F.min_by("row", text_or_empty()).alias("row")
    )
    return unique_rows.unionByName(deduplicated).select("row.*")


def _compute_signatures(texts: pa.Array, settings: MinHashConfig) -> Columns:
    shingle_sets = ShingleSets(texts, settings.shingle_words)
    half_keys = shingle_sets.half_keys(
        settings.n_halves, settings.minhashes_per_half
    ).view(np.int64)
    return {
        "n_shingles": shingle_sets.sizes,
        "digest": shingle_sets.digests(),
        "halves": pa.FixedSizeListArray.from_arrays(
            half_keys.ravel(), half_keys.shape[1]
        ),
        "bitmap": shingle_sets.parity_bitmaps(),
    }


def _compute_shingle_sets(texts: pa.Array, width: int) -> Columns:
    shingle_sets = ShingleSets(texts, width)
    return {"shingles": arrays.to_binary(shingle_sets.hashes, shingle_sets.offsets)}


def _find_groups(
    texts: DataFrame,
    candidates: DataFrame,
    settings: MinHashConfig,
    materialize: TableWriter,
) -> DataFrame:
    pairs = materialize(banding.pivot_pairs(candidates))
    endpoints = pairs.select("node").union(pairs.select("root"))
    paired_ids = materialize(endpoints.distinct().toDF("doc_id"))
    compute_shingles = partial(_compute_shingle_sets, width=settings.shingle_words)
    paired_texts = lookup(texts, paired_ids, ["doc_id"], "semi")
    shingle_sets = materialize(
        batches.measure_texts(paired_texts, compute_shingles, "shingles binary")
    )

    union_find = _UnionFind(shingle_sets, settings, materialize)
    union_find.link(pairs)
    candidates = lookup(candidates, paired_ids, ["doc_id"], "semi")
    with_groups = groups.with_root(
        candidates, union_find.roots, "doc_id", "group", spread_by="n_shingles"
    )
    union_find.link(
        materialize(banding.find_cross_group_pairs(with_groups, settings, materialize))
    )
    return union_find.roots


class _UnionFind:
    """Tracks connected components in ``roots``, merging pairs verified on their full shingle sets."""

    def __init__(
        self, shingle_sets: DataFrame, settings: MinHashConfig, materialize: TableWriter
    ):
        self._sets = shingle_sets
        self._settings = settings
        self._hold = materialize
        self.roots = shingle_sets.sparkSession.range(0).selectExpr(
            "id AS node", "id AS root"
        )

    def link(self, pairs: DataFrame) -> None:
        """Verify and merge each node's highest-``promise`` pair, then any pairs still disconnected."""
        if pairs.isEmpty():
            return
        best_root = F.max_by("root", F.struct("promise", "root")).alias("root")
        best_pairs = self._hold(pairs.groupBy("node").agg(best_root))
        self._confirm(best_pairs)
        remaining = lookup(pairs, best_pairs, ["node", "root"], "anti")
        remaining = groups.with_root(
            remaining, self.roots, "node", "node_group", spread_by="root"
        )
        remaining = groups.with_root(
            remaining, self.roots, "root", "root_group", spread_by="node"
        )
        remaining = self._hold(
            remaining.filter(F.col("node_group") != F.col("root_group"))
        )
        if not remaining.isEmpty():
            self._confirm(remaining)

    def _confirm(self, pairs: DataFrame) -> None:
        endpoints = pairs.select(
            "node", "root", F.explode(F.array("node", "root")).alias("doc_id")
        )
        if is_broadcastable(endpoints):
            joined = self._sets.join(F.broadcast(endpoints), "doc_id")
        else:
            joined = salted_join(
                endpoints, self._sets, ["doc_id"], "inner", ["node", "root"]
            )
        shingle_aggs = [
            F.max(F.when(F.col("doc_id") == F.col(side), F.col("shingles"))).alias(
                f"{side}_set"
            )
            for side in ("node", "root")
        ]
        pair_shingles = joined.groupBy("node", "root").agg(*shingle_aggs)
        verify = partial(_verify_pairs, settings=self._settings)
        edges = batches.map_partitions(pair_shingles, verify, "node long, root long")
        self.roots = groups.find_roots(self._hold(edges.unionByName(self.roots)))


def _verify_pairs(
    pairs: Iterator[pa.RecordBatch], settings: MinHashConfig
) -> Iterator[Columns]:
    for batch in pairs:
        is_match = []
        for shingle_sets in zip(batch["node_set"], batch["root_set"]):
            left, right = (
                np.frombuffer(shingles.as_buffer(), np.uint64)
                for shingles in shingle_sets
            )
            n_common = len(np.intersect1d(left, right, assume_unique=True))
            is_match.append(
                settings.is_reached(n_common, len(left) + len(right) - n_common)
            )
        yield {
            side: batch[side].filter(pa.array(is_match, pa.bool_()))
            for side in ("node", "root")
        }
