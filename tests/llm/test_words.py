import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from meterlab.llm import arrays, batches, groups
from meterlab.llm.words import Words
from tests.builders import make_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_rows,
    reference_connected_components,
    words_of,
)

TEXTS = st.lists(
    st.none() | st.text("ab\x00é🙂 \n\t\x85", max_size=40), min_size=1, max_size=6
)


@settings(deadline=None, database=None)
@given(TEXTS | st.just(EDGE_CASE_TEXTS))
def test_splits_words_and_hashes_match_only_for_equal_words(texts):
    words = Words(pa.array([None, *texts], pa.string())[1:])
    expected = [word for text in texts for word in words_of(text)]
    actual = [
        bytes(words.content[start:end]).decode()
        for start, end in zip(words.starts, words.ends)
    ]
    assert actual == expected
    assert list(words.counts) == [len(words_of(text)) for text in texts]
    assert (
        len(set(zip(expected, words.hashes)))
        == len(set(expected))
        == len(set(words.hashes))
    )


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 4))
def test_hashes_match_only_for_equal_windows_regardless_of_position(texts, width):
    words = Words(pa.array(texts, pa.string()))
    hashes = words.window_hashes(words.window_starts(width), width)
    expected = [
        tuple(doc_words[start : start + width])
        for doc_words in map(words_of, texts)
        for start in range(len(doc_words) - width + 1)
    ]
    assert (
        len(set(zip(expected, hashes, strict=True)))
        == len(set(expected))
        == len(set(hashes))
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 20) | st.integers(0, 2**64 - 1)))
def test_distinct_hashes_are_exact_when_only_low_bits_differ(values):
    hashes = np.array(values, np.uint64)
    distinct, inverse_indices = arrays.distinct_hashes(hashes)
    assert (
        distinct.tolist() == sorted(set(values))
        and distinct[inverse_indices].tolist() == values
    )


def test_batches_split_on_row_boundaries_without_data_loss():
    texts = ["a" * 30, None, "", "b" * 500, "c", "d" * 60, "e" * 60, ""]
    split_batches = list(batches.cut([pa.record_batch({"text": texts})], max_bytes=100))
    assert len(split_batches) > 1
    assert [
        text for batch in split_batches for text in batch["text"].to_pylist()
    ] == texts


def test_finds_connected_components_across_partitions_with_high_degree_node(
    spark, configure, monkeypatch
):
    monkeypatch.setattr(groups, "LINKS_AT_ONCE", 40)
    configure("spark.meterlab.rowsPerSalt", 10)
    chain = np.random.default_rng(0).permutation(40).tolist()
    edges = [*zip(chain, chain[1:]), *((node, 150) for node in range(100, 200)), (7, 7)]
    roots_df = groups.find_roots(
        make_df(spark, "node bigint, root bigint", edges).repartition(4)
    )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert collect_sorted_rows(roots_df) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )
