import numpy as np
import pytest

from meterlab.llm import batches, embedding_dedup
from meterlab.llm.embedding_dedup import (
    Tile,
    find_near_duplicate_vectors,
    find_similar_pairs,
)
from tests.builders import make_df
from tests.llm.corpora import (
    sort_rows,
    collect_sorted_rows,
    reference_connected_components,
    with_colliding_columns,
)


def make_embeddings(spark, rows):
    return with_colliding_columns(
        make_df(spark, "vec_id bigint, embedding array<double>", rows)
    )


def cosine_similarity_matrix(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T


def generate_clustered_vectors(dimension, n=600):
    """Generate randomly scaled, clustered vectors with cosines around 0.95; a third are copies."""
    rng = np.random.default_rng(dimension)
    centroids = rng.normal(size=(20, dimension))
    vectors = centroids[rng.integers(20, size=n)] + rng.normal(0, 0.25, (n, dimension))
    vectors[: n // 3] = vectors[0]
    return rng.permutation(vectors * rng.lognormal(0, 3, (n, 1)))


@pytest.mark.parametrize("element", ["float", "double"])
def test_duplicate_groups_match_brute_force(spark, element):
    vectors = generate_clustered_vectors(24).astype(np.float32).astype(np.float64)
    df = make_embeddings(spark, enumerate(vectors.tolist()))
    df = df.withColumn("embedding", df["embedding"].cast(f"array<{element}>"))
    adjacency = cosine_similarity_matrix(vectors) >= 0.95
    roots = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (n, adjacency[n].sum() - 1, roots[n], n == roots[n])
        for n in range(len(vectors))
    ]
    assert (
        collect_sorted_rows(find_near_duplicate_vectors(df, components_per_tile=2000))
        == expected
    )


def test_only_candidates_are_shuffled_in_full_precision(spark, monkeypatch):
    shuffled_bytes = []
    original_reduce_shards = batches.reduce_shards

    def record_shuffled_bytes(blocks_df, *args):
        shuffled_bytes.append(
            blocks_df.selectExpr("sum(length(components))").first()[0]
        )
        return original_reduce_shards(blocks_df, *args)

    monkeypatch.setattr(batches, "reduce_shards", record_shuffled_bytes)
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(10_000, 64))
    vectors[-300:] = vectors[:300] + rng.normal(0, 0.1, (300, 64))
    result_df = find_near_duplicate_vectors(
        make_embeddings(spark, enumerate(vectors.tolist()))
    )
    expected = [
        (offset + n, 1, n, not offset) for offset in (0, 9700) for n in range(300)
    ]
    assert collect_sorted_rows(result_df.filter("n_links > 0 OR NOT kept")) == expected
    assert shuffled_bytes == [0, vectors[:600].nbytes]


@pytest.mark.parametrize("dimension", [2, 64, 1500])
def test_quantization_bounds_find_all_pairs_with_few_recomputations(
    dimension, monkeypatch
):
    recompute_counts = []
    original_cosines = embedding_dedup._cosines
    monkeypatch.setattr(
        embedding_dedup,
        "_cosines",
        lambda a, b: recompute_counts.append(len(a)) or original_cosines(a, b),
    )
    vectors = generate_clustered_vectors(dimension)
    vectors[:10, 0] *= 100
    tile = Tile.quantise(np.arange(len(vectors)), np.ones(len(vectors)), vectors)
    assert tile.codes.dtype == np.int8
    assert np.array_equal(
        find_similar_pairs(tile, tile, 0.95),
        np.nonzero(cosine_similarity_matrix(vectors) >= 0.95),
    )
    assert 0 < sum(recompute_counts) < 0.05 * len(vectors) ** 2


def test_handles_edge_case_vectors_and_similarity_at_threshold(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (20, [1, 0, 0, 0, 0]),
        (21, [19, 5, 3, 2, 1]),
        (22, [19, -5, -3, -2, -1.000001]),
        (30, [1e300, 1e300]),
        (31, [1e-300, 1e-300]),
        (32, [1, 1, 0]),
        (None, [1, 1]),
        *[(40, [0, 0, 1])] * 2,
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id in [*range(12), 22, 32, None]]
    expected += [(40, 1, 40, True)] * 2
    expected += [
        (20, 1, 20, True),
        (21, 1, 20, False),
        (30, 1, 30, True),
        (31, 1, 30, False),
    ]
    assert collect_sorted_rows(
        find_near_duplicate_vectors(make_embeddings(spark, rows))
    ) == sort_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(make_embeddings(spark, [])).count() == 0
