"""Test clustering, lookalike groups and nearest neighbours against brute-force NumPy references."""

import numpy as np
import pandas as pd
import pytest

from meterlab.models import neighbours
from meterlab.models.clustering import cluster_shapes
from meterlab.models.lookalikes import find_lookalike_groups
from meterlab.models.neighbours import find_similar_homes
from meterlab.plans.modelling import run_day_clustering
from meterlab.queries.inputs import load_deduplicated_usage
from meterlab.schema import METER, POWER, RAW_TABLE, READING_KEY, TS
from meterlab.sources.inputs import table_path
from tests.builders import make_df, collect_sorted_tuples


def reference_load_shapes(data_dir, *keys):
    readings_pdf = pd.read_parquet(table_path(data_dir, RAW_TABLE))
    power_pdf = readings_pdf.groupby(READING_KEY)[POWER].max().dropna().reset_index()
    power_pdf = power_pdf.assign(day=power_pdf[TS].dt.date, hour=power_pdf[TS].dt.hour)
    curves_pdf = power_pdf.pivot_table(POWER, list(keys), "hour").dropna()
    curves_pdf = curves_pdf[curves_pdf.sum(axis=1) > 0]
    return curves_pdf.div(curves_pdf.sum(axis=1), axis=0)


def make_shapes_df(spark, points):
    return make_df(
        spark, f"{METER} bigint, shape array<double>", enumerate(points.tolist())
    )


def pairwise_distances(points, others):
    return np.array([np.linalg.norm(others - point, axis=1) for point in points])


def reference_groups(ids, districts, points, radius=0.05):
    adjacency = (pairwise_distances(points, points) <= radius) & (
        districts[:, None] == districts
    )
    labels, previous_labels = ids, None
    while not np.array_equal(labels, previous_labels):
        labels, previous_labels = (
            np.where(adjacency, labels, ids.max()).min(axis=1),
            labels,
        )
    return [
        (i, d, label, (labels == label).sum())
        for i, d, label in zip(ids, districts, labels)
    ]


def neighbour_recall(neighbours_df, ids, points):
    """Validate the result and return the fraction of matches within the exact k-NN distance (k <= 5)."""
    distance_matrix = pd.DataFrame(pairwise_distances(points, points), ids, ids)
    k = min(5, len(ids) - 1)
    pdf = neighbours_df.toPandas().sort_values([METER, "distance", "neighbour_id"])
    assert pdf["position"].tolist() == list(range(1, k + 1)) * len(ids)
    assert not pdf.duplicated([METER, "neighbour_id"]).any()
    assert (pdf[METER] != pdf["neighbour_id"]).all()
    expected_distances = [
        distance_matrix.at[home, other]
        for home, other in zip(pdf[METER], pdf["neighbour_id"])
    ]
    assert pdf["distance"].tolist() == pytest.approx(expected_distances)
    return np.mean(
        pdf["distance"] <= np.repeat(np.sort(distance_matrix)[:, k], k) + 1e-12
    )


def random_load_shapes(n):
    return (
        np.random.default_rng(2).normal(0, 1, (n, 24)) * np.r_[[0.06] * 3, [0.012] * 21]
    )


@pytest.fixture
def compared_pairs(monkeypatch):
    """Record the neighbour search's candidate pair count for each layer below the top."""
    pair_counts = []
    original_search = neighbours._search

    def search_spy(queries_df, candidates_df, n):
        pair_counts.append(
            queries_df.select("cell").join(candidates_df.select("cell"), "cell").count()
        )
        return original_search(queries_df, candidates_df, n)

    monkeypatch.setattr(neighbours, "_search", search_spy)
    return pair_counts


def test_day_clustering_matches_lloyds_algorithm(spark, warehouse, sample_data):
    data_dir = sample_data("sf0.01")
    shapes_pdf = reference_load_shapes(data_dir, METER, "day")
    points = shapes_pdf.to_numpy()
    centroids = np.repeat(np.eye(4), 6, axis=1) / 6
    for _ in range(10):
        assignments = pairwise_distances(points, centroids).round(9).argmin(axis=1)
        for cluster in set(assignments):
            centroids[cluster] = points[assignments == cluster].mean(axis=0)

    actual = collect_sorted_tuples(
        run_day_clustering(load_deduplicated_usage(spark, data_dir), warehouse)
    )
    final_distances = pairwise_distances(points, centroids)
    assert [row[:2] for row in actual] == list(shapes_pdf.index)
    assert [row[2] for row in actual] == list(final_distances.argmin(axis=1))
    assert [row[3] for row in actual] == pytest.approx(final_distances.min(axis=1))
    stored_centroids = collect_sorted_tuples(warehouse.read("load_shape_centres"))
    assert [share for *_, share in stored_centroids] == pytest.approx(centroids.ravel())


def test_ties_resolve_to_first_cluster_and_empty_clusters_keep_centroids(spark):
    result = cluster_shapes(make_shapes_df(spark, np.full((2, 24), 1 / 24)))
    assert collect_sorted_tuples(result.assignments) == [(0, 0, 0), (1, 0, 0)]
    assert result.centres[3] == [0] * 18 + [1 / 6] * 6


def test_lookalike_groups_are_exact_when_district_spans_many_chunks(spark):
    rng = np.random.default_rng(1)
    scattered = rng.normal(0, 1, (350, 24)) * np.r_[[0.06] * 3, [0.005] * 21]
    dense_clusters = np.repeat(rng.normal(0, 0.006, (3, 24)), 70, axis=0) + rng.normal(
        0, 5e-4, (210, 24)
    )
    chain = 1 + np.outer(np.arange(40), np.eye(24)[5]) * 0.049
    points = rng.permutation(
        np.vstack([scattered, dense_clusters, chain, np.repeat(scattered[:1], 60, 0)])
    )
    ids = np.arange(len(points))
    districts = np.where(ids < 15, 2, 1)
    meters_df = make_df(spark, "meters", zip(ids.tolist(), districts.tolist()))
    groups_df = find_lookalike_groups(
        make_shapes_df(spark, points), meters_df, pack_size=20
    )
    assert collect_sorted_tuples(groups_df) == reference_groups(ids, districts, points)


def test_neighbour_search_maintains_recall_with_many_cells_and_duplicates(spark):
    rng = np.random.default_rng(2)
    points = random_load_shapes(1500)
    points = rng.permutation(np.vstack([points, np.repeat(points[:1], 300, axis=0)]))
    neighbours_df = find_similar_homes(make_shapes_df(spark, points))
    assert neighbour_recall(neighbours_df, np.arange(len(points)), points) >= 0.94


def test_candidate_pairs_scale_near_linearly_with_fleet_size(spark, compared_pairs):
    find_similar_homes(make_shapes_df(spark, random_load_shapes(3000)))
    small_fleet_pair_count = sum(compared_pairs)
    compared_pairs.clear()
    find_similar_homes(make_shapes_df(spark, random_load_shapes(12_000)))
    assert sum(compared_pairs) < 6 * small_fleet_pair_count


@pytest.mark.parametrize("n_homes", [0, 1, 3])
def test_neighbour_search_returns_all_other_homes_for_small_fleet(spark, n_homes):
    neighbours_df = find_similar_homes(make_shapes_df(spark, np.eye(24)[:n_homes]))
    expected_pairs = [
        (home, other)
        for home in range(n_homes)
        for other in range(n_homes)
        if other != home
    ]
    assert [
        (home, other) for home, _, other, _ in collect_sorted_tuples(neighbours_df)
    ] == expected_pairs
