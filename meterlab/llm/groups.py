"""Group nodes into connected components, each identified by its smallest node id."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlab.llm.batches import Columns, map_partitions
from meterlab.operators.components import connected_components
from meterlab.operators.joins import skew_aware_lookup

LINKS_AT_ONCE = 500_000


def find_roots(edges: DataFrame) -> DataFrame:
    """Map each node in the materialized edges (``node``, ``root``) to its component's smallest id.

    Root nodes themselves are omitted. Tasks first contract edges into star graphs locally, in
    bounded chunks, so the distributed connected components step needs fewer iterations.
    """
    coalesced = edges.select("node", "root").coalesce(
        edges.count() // LINKS_AT_ONCE + 1
    )
    contract = partial(_contract_edges, n_links=LINKS_AT_ONCE)
    return connected_components(
        map_partitions(coalesced, contract, "node long, root long")
    )


def with_root(
    df: DataFrame, roots: DataFrame, node: str, name: str, spread_by: str
) -> DataFrame:
    """Add the component root of column ``node`` as ``name``. An isolated node is its own root."""
    lookup = roots.select(F.col("node").alias(node), F.col("root").alias(name))
    joined = skew_aware_lookup(df, lookup, [node], "left", [spread_by])
    return joined.withColumn(name, F.coalesce(name, node))


def union_groups(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Run union-find in place; ``roots[i]`` remains the smallest index in ``i``'s component."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _contract_edges(
    batches: Iterator[pa.RecordBatch], n_links: int
) -> Iterator[Columns]:
    buffer: list[np.ndarray] = []
    for batch in batches:
        buffer.append(np.column_stack([batch["node"], batch["root"]]))
        if sum(map(len, buffer)) >= n_links:
            yield _to_star_edges(np.concatenate(buffer))
            buffer.clear()
    if buffer:
        yield _to_star_edges(np.concatenate(buffer))


def _to_star_edges(edges: np.ndarray) -> Columns:
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    union_groups(roots, *endpoints.reshape(-1, 2).T)
    return {"node": nodes, "root": nodes[roots]}
