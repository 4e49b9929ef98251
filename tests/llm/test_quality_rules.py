from collections import Counter

import numpy as np
import pytest

from meterlab.llm.quality_rules import (
    SIGNALS,
    drop_rejected,
    fit_beta_prior,
    evaluate_documents,
)
from tests.builders import make_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    words_of,
)


def reference_quality_signals(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines),
        n_dup_lines,
        len(repeated_positions),
    )


def test_quality_signals_match_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(n, 30, vocabulary=3).replace("w0 ", "\n") for n in range(40)),
        "a line\na line \nA line\n \n \na line\r\na line",
        "# 50% <b> & a|b *$*",
        "a a a a",
        generate_text("long", 200_000, vocabulary=80),
    ]
    actual = collect_sorted_rows(
        evaluate_documents(make_documents(spark, enumerate(texts))), "doc_id", *SIGNALS
    )
    assert actual == [
        (doc_id, *reference_quality_signals(text)) for doc_id, text in enumerate(texts)
    ]


def test_each_rule_fails_just_past_its_threshold(spark):
    expected_failures = {
        generate_text(0, 50): [],
        generate_text(0, 49): ["too_short"],
        f"{generate_text(1, 25)} {generate_text(2, 50)} {generate_text(1, 25)}": [],
        f"{generate_text(1, 25)} {generate_text(2, 49)} {generate_text(1, 25)}": [
            "repeated_words"
        ],
        generate_text(3, 100) + "#" * 25: [],
        generate_text(3, 100) + "#" * 26: ["symbols"],
        generate_text(4, 60) + "\nend" * 3: [],
        generate_text(4, 60) + "\nend" * 4: ["repeated_lines"],
        generate_text(5, 60).replace("w", "w" * 30): ["word_length"],
        None: ["too_short"],
    }
    evaluated_df = evaluate_documents(
        make_documents(spark, enumerate(expected_failures))
    )
    actual = collect_sorted_rows(evaluated_df, "doc_id", "failed_rules")
    assert [failed_rules for _, failed_rules in actual] == list(
        expected_failures.values()
    )


@pytest.mark.parametrize("max_broadcast_rows", [0, 1000])
def test_rejects_entire_host_only_with_enough_failures(
    spark, configure, max_broadcast_rows
):
    configure("spark.meterlab.maxBroadcastRows", max_broadcast_rows)
    configure("spark.meterlab.rowsPerSalt", 20)
    pass_fail_counts = {
        "spam": (5, 45),
        "unlucky": (1, 2),
        None: (2, 30),
        "large": (140, 10),
    }
    pass_fail_counts |= {f"usual {n}": (18, n % 4) for n in range(12)}
    rows = [
        (doc_id, generate_text(doc_id, 60 if doc_id < n_passed else 5), host)
        for host, (n_passed, n_failed) in pass_fail_counts.items()
        for doc_id in range(n_passed + n_failed)
    ]
    retained_counts = Counter(
        row.source for row in drop_rejected(make_documents(spark, rows)).collect()
    )
    assert retained_counts == {
        host: n for host, (n, _) in pass_fail_counts.items() if host != "spam"
    }


def test_beta_prior_recovers_true_mean_and_concentration(spark):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(1, 60, 4000)
    failure_counts = rng.binomial(doc_counts, rng.beta(2, 8, len(doc_counts)))
    host_counts_df = make_df(
        spark, "n_docs bigint, n_failed bigint", zip(doc_counts, failure_counts)
    )
    assert fit_beta_prior(host_counts_df) == pytest.approx((0.2, 10), rel=0.1)


def test_single_host_is_not_rejected_and_valid_rows_are_unchanged(spark):
    valid_rows = [
        (None, generate_text(1, 60), "a"),
        (1, generate_text(2, 60), "a"),
        (1, generate_text(2, 60), "a"),
    ]
    docs_df = make_documents(
        spark, valid_rows + [(doc_id, "short", "a") for doc_id in [None, *range(50)]]
    )
    valid_df = drop_rejected(docs_df)
    assert valid_df.columns == docs_df.columns
    assert collect_sorted_rows(valid_df, "doc_id", "text", "source") == sort_rows(
        valid_rows
    )


def test_empty_input_returns_no_rows(spark):
    assert evaluate_documents(make_documents(spark, [])).count() == 0
