import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from meterlab.llm import banding
from meterlab.llm.minhash_dedup import (
    MinHashConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from meterlab.llm.shingles import ShingleSets, fold_bitmaps
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    sort_rows,
    lower,
    generate_text,
    collect_sorted_rows,
    reference_connected_components,
    words_of,
)


def shingles(text, width):
    words = words_of(lower(text))
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width, 0) + 1)
    } - {()}


def reference_duplicate_groups(rows, width):
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(shingle_sets.items(), 2)
        if (overlap := len(left & right))
        and 100 * overlap >= 80 * (len(left) + len(right) - overlap)
    ]
    roots = reference_connected_components(shingle_sets, edges)
    return sorted(
        (n, len(shingle_sets[n]), roots[n], n == roots[n]) for n in shingle_sets
    )


def make_adversarial_corpus(width):
    """Build near-threshold clusters, an edit chain, templated texts, duplicates and edge cases."""
    base = generate_text("base", 60 * width)
    template = generate_text("template", 70)
    long_text = generate_text("long", 30_000)
    edit_chain = [generate_text("chain", 50 * width)]
    for step in range(25):
        edit_chain.append(apply_random_edits(edit_chain[-1], step, 4))
    texts = [
        *(apply_random_edits(base, n, 2 + n % 7) for n in range(90)),
        *(f"{template} {generate_text(n, 6 + n % 12)}" for n in range(60)),
        *edit_chain,
        *[
            generate_text("copy", 30),
            generate_text("copy", 30).upper().replace(" ", "\n "),
        ]
        * 40,
        *(apply_random_edits(long_text, n, n) for n in (0, 100, 3000)),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts, -20))


def test_groups_match_all_pairs_reference(spark):
    rows = make_adversarial_corpus(width=5)
    groups_df = find_near_duplicate_groups(make_documents(spark, rows))
    assert collect_sorted_rows(groups_df) == reference_duplicate_groups(rows, width=5)


def test_tiling_and_salted_joins_find_all_edges_missed_by_pivots(
    spark, configure, monkeypatch
):
    configure("spark.meterlab.maxBroadcastRows", 0)
    configure("spark.meterlab.rowsPerSalt", 25)
    monkeypatch.setattr(
        banding,
        "pivot_pairs",
        lambda candidates_df: candidates_df.selectExpr(
            "doc_id node", "doc_id root", "1L promise"
        ),
    )
    rows = make_adversarial_corpus(width=2)
    groups_df = find_near_duplicate_groups(
        make_documents(spark, rows), MinHashConfig(shingle_words=2, tile_size=16)
    )
    assert collect_sorted_rows(groups_df) == reference_duplicate_groups(rows, width=2)


def test_keeps_one_row_per_group_with_inclusive_threshold(spark):
    expected = [
        (1, "a b c d"),
        (3, "f g h"),
        (4, "f g h i"),
        (5, ""),
        (6, ""),
        (7, "x"),
    ]
    expected += [(None, "a b c d"), (None, "a b c d")]
    docs_df = make_documents(
        spark, [*expected, (1, "a b c d"), (2, "a b c d e"), (7, "y")]
    )
    deduped_df = drop_near_duplicates(docs_df, MinHashConfig(shingle_words=1))
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == sort_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(make_documents(spark, [])).count() == 0


def test_half_key_collisions_match_binomial_mean_and_variance():
    config = MinHashConfig()
    texts = [
        " ".join(f"p{pair_id}w{word_id}" for word_id in range(start, start + 45))
        for pair_id in range(3000)
        for start in (0, 5)
    ]
    keys = ShingleSets(pa.array(texts), 1).half_keys(
        config.n_halves, config.minhashes_per_half
    )
    collision_counts = (keys[0::2] == keys[1::2]).sum(axis=1)
    collision_prob = 0.8**4
    assert config.n_halves == 28 and collision_counts.min() >= 2
    assert collision_counts.mean() == pytest.approx(28 * collision_prob, rel=0.02)
    assert collision_counts.var() == pytest.approx(
        28 * collision_prob * (1 - collision_prob), rel=0.1
    )


def test_folded_bitmap_distance_is_lower_bound_on_symmetric_difference():
    words = generate_text("bitmap", 600).split()
    texts = [" ".join(words[:n]) for n in (0, 3, 240, 250, 270, 510, 520, 600)]
    bitmaps = ShingleSets(pa.array(texts), 2).parity_bitmaps().to_pylist()
    for (a, left), (b, right) in combinations(zip(texts, bitmaps), 2):
        hamming_distance = np.bitwise_count(
            np.bitwise_xor(*fold_bitmaps([left, right]))
        ).sum()
        assert 0 < hamming_distance <= len(shingles(a, 2) ^ shingles(b, 2))


def test_config_rejects_unsupported_threshold():
    with pytest.raises(ValueError, match="fewer minhashes"):
        MinHashConfig(threshold=0.5)
    assert MinHashConfig(threshold=0.5, minhashes_per_half=2).n_halves < 64
