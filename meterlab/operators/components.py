"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). Long paths shrink
geometrically. Each step is an aggregation and an equi-join, so no adjacency lists are collected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlab.operators.joins import salted_join
from meterlab.runtime import materialize
from meterlab.sources.scratch import temporary_tables


def connected_components(edges: DataFrame) -> DataFrame:
    """Rewrite edges (``node``, ``root``) until each ``root`` is the minimum node of its component.

    The result has one row per connected node, excluding the roots themselves.
    """
    # Use tables because checkpoints keep the optimizer's size estimate, which each pass squares.
    with temporary_tables(edges.sparkSession) as write_temp_table:
        edges = write_temp_table(_orient_edges(edges))
        while not _is_forest_of_stars(edges):
            edges = write_temp_table(_small_star(write_temp_table(_large_star(edges))))
        return materialize(edges)


def _orient_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter(F.col("node") != F.col("root"))
        .select(
            F.greatest("node", "root").alias("node"),
            F.least("node", "root").alias("root"),
        )
        .distinct()
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined = salted_join(edges, min_neighbours, ["root"], "left", spread_by=["node"])
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = salted_join(
        edges, _min_neighbours(edges), ["node"], "inner", spread_by=["root"]
    )
    return joined.select(
        source_node.alias("node"), F.col("lowest").alias("root")
    ).distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node that has a root appears in exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (node, has_root)"
    )
    nodes = endpoints.groupBy("node").agg(
        (F.bool_or("has_root") & (F.count("*") > 1)).alias("tangled")
    )
    return nodes.filter("tangled").isEmpty()
