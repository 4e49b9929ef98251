import random
import re
from collections import Counter
from fractions import Fraction

import pytest

from meterlab.llm.mixing import (
    MixConfig,
    cyclic_weights,
    fixed_weights,
    mix_documents,
    plan_mix,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    collect_sorted_rows,
    words_of,
)

CYCLIC_MIX = MixConfig(cyclic_weights([1, 2, 3]))


def reference_redistributed_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: i % 3 + 1 for i, source in enumerate(sources)}
    capped_targets = {}
    while True:
        words_per_weight = Fraction(
            sum(sizes.values()) - sum(capped_targets.values()), sum(weights.values())
        )
        over_cap = [
            source
            for source, weight in weights.items()
            if words_per_weight * weight > 3 * sizes[source]
        ]
        if not over_cap:
            return capped_targets | {
                source: words_per_weight * weight for source, weight in weights.items()
            }
        for source in over_cap:
            capped_targets[source] = 3 * sizes[source]
            del weights[source]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    doc_counts = {
        "hot": 300,
        "B": 40,
        "a": 25,
        "": 3,
        "é": 60,
        "￿": 12,
        "🙂": 30,
        None: 20,
    }
    texts = [
        (generate_text(n, rng.randrange(40)).replace(" w1", "\nw1"), source)
        for source, count in doc_counts.items()
        for n in range(count)
    ]
    texts += [(text, "odd") for text in EDGE_CASE_TEXTS] + [
        (None, "wordless"),
        (generate_text(0, 9000), "hot"),
    ]
    return [(doc_id, *row) for doc_id, row in enumerate(texts)]


@pytest.fixture(scope="module")
def plan(spark, rows):
    return collect_sorted_rows(plan_mix(make_documents(spark, rows), CYCLIC_MIX))


def test_each_source_meets_target_word_count(rows, plan):
    sizes = Counter()
    sampled_words = Counter()
    n_truncated = Counter()
    for _, text, source in rows:
        sizes[source] += len(words_of(text))
    targets = reference_redistributed_targets(sizes)
    for (_, text, _), (_, source, size, source_size, target, n_sampled) in zip(
        rows, plan, strict=True
    ):
        assert (size, source_size) == (len(words_of(text)), sizes[source])
        assert target == pytest.approx(float(targets[source]))
        epochs = targets[source] // max(source_size, 1)
        assert epochs * size <= n_sampled <= min(epochs + 1, 3) * size
        sampled_words[source] += n_sampled
        n_truncated[source] += n_sampled % max(size, 1) > 0
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )
    assert max(n_truncated.values()) == 1


def test_mixed_corpus_matches_plan_regardless_of_partitioning(
    spark, configure, capsys, rows, plan
):
    configure("spark.meterlab.maxBroadcastRows", 0)
    configure("spark.meterlab.rowsPerSalt", 50)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    mixed_df = mix_documents(
        make_documents(spark, rows[::-1], partitions=7), CYCLIC_MIX
    )
    sampled_words = Counter()
    for doc_id, epoch, text in collect_sorted_rows(
        mixed_df, "row.doc_id", "epoch", "text"
    ):
        assert rows[doc_id][1].startswith(text) and epoch < 3
        sampled_words[doc_id] += len(words_of(text))
    assert sampled_words == {row[0]: row[-1] for row in plan if row[-1]}
    mixed_df.explain()
    assert not re.search("Python|Arrow|SinglePartition", capsys.readouterr().out)


def test_fixed_weights_with_null_and_duplicate_ids(spark):
    rows = [
        (None, "a b", "x"),
        (1, "a b", "x"),
        (1, "a b", "x"),
        (2, "c", None),
        (3, "d e", "z"),
    ]
    config = MixConfig(fixed_weights({"x": 1, None: 5}), budget_share=10, max_epochs=2)
    actual = collect_sorted_rows(
        plan_mix(make_documents(spark, rows), config), "doc_id", "taken"
    )
    assert actual == [(1, 4), (1, 4), (2, 2), (3, 0), (None, 4)]


@pytest.mark.parametrize("rows", [[], [(1, "", "x")]])
def test_input_without_words_samples_nothing(spark, rows):
    expected = [(1, "x", 0, 0, 0.0, 0)] * len(rows)
    assert (
        collect_sorted_rows(plan_mix(make_documents(spark, rows), CYCLIC_MIX))
        == expected
    )
