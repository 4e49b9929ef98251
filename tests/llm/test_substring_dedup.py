import pytest

from meterlab.llm import batches, exchange
from meterlab.llm.substring_dedup import remove_repeats, find_repeated_spans
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    words_of,
)


def reference_substring_dedup(rows, window):
    seen = set()
    for doc_id, text in sorted(rows):
        words, removed_positions = words_of(text), set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed_positions.update(range(start, start + window))
            seen.add(ngram)
        retained_words = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        yield doc_id, retained_words, len(words), len(removed_positions)


@pytest.mark.parametrize(
    ("window", "partitions", "is_relayed"),
    [(1, 2, False), (5, 1, False), (5, 7, False), (20, 3, False), (5, 16, True)],
)
def test_substring_dedup_matches_sequential_reference(
    spark, monkeypatch, window, partitions, is_relayed
):
    if is_relayed:
        monkeypatch.setattr(batches, "TEXT_BYTES_PER_SHARD", 30_000)
        monkeypatch.setattr(exchange, "MAX_FAN_OUT", 20)
    passage = generate_text("passage", 60)
    texts = [
        *(generate_text(n, 40, vocabulary=3) for n in range(30)),
        *(
            f"{generate_text(n, n)}\n{passage} {generate_text(-n, 30)}"
            for n in range(1, 30)
        ),
        "again " * 500,
        generate_text("long", 150_000) + " " + passage,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    rows = [((i * 37) % 101 - 50, text) for i, text in enumerate(texts)]
    result = collect_sorted_rows(
        remove_repeats(make_documents(spark, rows, partitions), window)
    )
    actual = [(doc_id, words_of(text), *counts) for doc_id, text, *counts in result]
    assert actual == list(reference_substring_dedup(rows, window))


def test_merges_overlapping_and_adjacent_windows_and_preserves_other_whitespace(spark):
    docs_df = make_documents(spark, [(1, "a b c . d e"), (2, " x\na b  c d e\ny\td e")])
    assert collect_sorted_rows(find_repeated_spans(docs_df, window=2)) == [
        (2, [(1, 6), (7, 9)], 0)
    ]
    assert collect_sorted_rows(remove_repeats(docs_df, window=2))[1] == (
        2,
        " x\ny\t",
        9,
        7,
    )


def test_handles_null_and_duplicate_ids(spark):
    rows = [
        (None, "a b"),
        (1, "a b"),
        (1, "a b"),
        (2, "c a b d"),
        (2, "c a b d"),
        (2, "e f"),
    ]
    expected = [
        (None, "a b"),
        (1, "a b"),
        (1, "a b"),
        (2, "c d"),
        (2, "c d"),
        (2, "e f"),
    ]
    result_df = remove_repeats(make_documents(spark, rows), window=2)
    assert collect_sorted_rows(result_df, "doc_id", "text") == sort_rows(expected)


@pytest.mark.parametrize("partitions", [1, 3])
def test_spans_are_removed_per_text_for_duplicate_ids(spark, partitions):
    cases = {
        "a b c d": "c d",
        "a b e f": "e f",
        "g h a b": "g h ",
        "i j k l": "i j k l",
    }
    docs_df = make_documents(
        spark, [(1, "a b"), *((2, text) for text in cases)], partitions
    )
    expected = [(1, "a b"), *((2, deduped_text) for deduped_text in cases.values())]
    assert (
        collect_sorted_rows(remove_repeats(docs_df, window=2), "doc_id", "text")
        == expected
    )


def test_rows_are_deduplicated_within_batch_before_shuffle(spark, monkeypatch):
    shuffle_inputs = []
    reduce_shards = batches.reduce_shards
    monkeypatch.setattr(
        batches,
        "reduce_shards",
        lambda *args: shuffle_inputs.append(args[0]) or reduce_shards(*args),
    )
    docs_df = make_documents(
        spark, [(1, "a b c"), *[(2, "a b c d")] * 500], partitions=1
    )
    assert collect_sorted_rows(
        find_repeated_spans(docs_df, window=2), "doc_id", "spans"
    ) == [(2, [(0, 3)])]
    assert (
        shuffle_inputs[0].selectExpr("sum(length(fingerprints)) / 8").first()[0]
        == 2 + 3
    )


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "too short")]])
def test_removes_nothing_when_input_has_no_full_window(spark, rows):
    expected = [(doc_id, text or "", len(words_of(text)), 0) for doc_id, text in rows]
    assert collect_sorted_rows(remove_repeats(make_documents(spark, rows))) == expected
