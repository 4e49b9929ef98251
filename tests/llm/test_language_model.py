import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from meterlab.llm import arrays, batches, exchange, language_model
from meterlab.llm.hash_arrays import MappedShards, encode_shard
from meterlab.llm.language_model import FALLBACK_DISCOUNTS, KneserNeyModel
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    lower,
    collect_sorted_rows,
    words_of,
)

START, END = object(), object()


class ReferenceKneserNeyModel:
    """Reference implementation of interpolated modified Kneser-Ney using word tuples."""

    def __init__(self, texts, order):
        self.order = order
        ngram_counts = Counter(
            tuple(tokens[start : start + length])
            for tokens in map(self.tokens, texts)
            for length in range(1, order + 1)
            for start in range(len(tokens) - length + 1)
        )
        del ngram_counts[START,]
        continuation_counts = Counter(ngram[1:] for ngram in ngram_counts)
        self.followers = defaultdict(dict)
        counts_of_counts = defaultdict(Counter)
        for ngram, count in ngram_counts.items():
            adjusted = (
                count
                if len(ngram) == order or ngram[0] is START
                else continuation_counts[ngram]
            )
            self.followers[ngram[:-1]][ngram[-1]] = adjusted
            counts_of_counts[len(ngram)][adjusted] += 1
        self.discounts = {
            length: self.estimate(n) for length, n in counts_of_counts.items()
        }

    @staticmethod
    def tokens(text):
        return [START, *words_of(lower(text)), END]

    @staticmethod
    def estimate(n):
        if not all(n[k] for k in (1, 2, 3, 4)):
            return FALLBACK_DISCOUNTS
        y = n[1] / (n[1] + 2 * n[2])
        discounts = (
            1 - 2 * y * n[2] / n[1],
            2 - 3 * y * n[3] / n[2],
            3 - 4 * y * n[4] / n[3],
        )
        return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS

    def chance(self, word, context):
        lower_order_prob = (
            self.chance(word, context[1:])
            if context
            else 1 / (len(self.followers[()]) + 1)
        )
        if not (counts := self.followers.get(context)):
            return lower_order_prob
        discounts = {
            w: self.discounts[len(context) + 1][min(n, 3) - 1]
            for w, n in counts.items()
        }
        discounted_count = counts.get(word, 0) - discounts.get(word, 0)
        return (discounted_count + sum(discounts.values()) * lower_order_prob) / sum(
            counts.values()
        )

    def score(self, text):
        tokens = self.tokens(text)
        return sum(
            math.log10(
                self.chance(
                    tokens[end], tuple(tokens[max(end - self.order + 1, 0) : end])
                )
            )
            for end in range(1, len(tokens))
        )


def generate_markov_text(rng, n_words):
    """Generate text from a Markov chain so that word order affects its likelihood."""
    word_id, words = rng.randrange(150), []
    for _ in range(n_words):
        word_id = (
            (word_id * 7 + rng.randrange(2)) % 150
            if rng.random() < 0.8
            else rng.randrange(400)
        )
        words.append(f"{rng.choice('Ww')}{word_id}")
    return " ".join(words)


@pytest.fixture(scope="module")
def training_texts():
    rng = random.Random(0)
    texts = [generate_markov_text(rng, rng.randrange(40)) for _ in range(150)]
    return [*texts, *texts[:10], "la " * 200, *EDGE_CASE_TEXTS]


@pytest.fixture(scope="module")
def trigrams(spark, training_texts, tmp_path_factory):
    model_dir = str(tmp_path_factory.mktemp("models") / "with space")
    KneserNeyModel.train(
        make_documents(spark, enumerate(training_texts)), folder=model_dir
    )
    return KneserNeyModel.load(spark, model_dir)


def score_texts(spark, model, texts):
    scored_df = model.score(make_documents(spark, enumerate(texts)))
    return [score for _, score in collect_sorted_rows(scored_df, "doc_id", "score")]


@pytest.mark.parametrize("order", [1, 3, 4])
def test_scores_match_reference_model(spark, training_texts, trigrams, order):
    docs_df = make_documents(spark, enumerate(training_texts), partitions=5)
    model = trigrams if order == 3 else KneserNeyModel.train(docs_df, order)
    reference = ReferenceKneserNeyModel(training_texts, order)
    texts = [
        *training_texts[-25:],
        generate_markov_text(random.Random(1), 60),
        "never seen w3",
    ]
    assert reference.discounts[min(order, 2)] != FALLBACK_DISCOUNTS
    assert score_texts(spark, model, texts) == pytest.approx(
        list(map(reference.score, texts)), rel=1e-9
    )


def test_reference_probabilities_sum_to_one(training_texts):
    reference = ReferenceKneserNeyModel(training_texts, 3)
    vocabulary = [*reference.followers[()], "unknown"]
    for context in [(START,), ("la", "la"), ("w1", "w7"), ("unknown", "w7")]:
        assert sum(
            reference.chance(word, context) for word in vocabulary
        ) == pytest.approx(1)


def test_held_out_text_scores_higher_than_shuffled_text(spark, trigrams):
    rng = random.Random(2)
    words = generate_markov_text(rng, 200_000).split()
    texts = [" ".join(words), " ".join(rng.sample(words, len(words)))]
    original_score, shuffled_score = score_texts(spark, trigrams, texts)
    assert shuffled_score < 1.5 * original_score < 0


def test_token_counts_and_unigram_baseline_match_known_values(spark):
    model = KneserNeyModel.train(
        make_documents(spark, [(1, "a A b"), (None, None)]), order=2
    )
    scored_df = model.score(make_documents(spark, [(None, "a z"), (None, "a z")]))
    baseline_score = pytest.approx(math.log10(3 / 9 * 1 / 9 * 3 / 9))
    assert model.n_tokens == 5
    assert [row[:4] for row in scored_df.collect()] == [
        (None, 3, 2, baseline_score)
    ] * 2


def test_train_and_score_handle_empty_input(spark):
    model = KneserNeyModel.train(make_documents(spark, []), order=2)
    assert collect_sorted_rows(model.score(make_documents(spark, [(1, "a")]))) == [
        (1, 2, 0, 0, 0, 1)
    ]
    assert model.score(make_documents(spark, [])).count() == 0


def test_supports_model_storage_accessible_only_through_spark(spark, tmp_path):
    mount_key = "fs.viewfs.mounttable.models.link./shared"
    spark.sparkContext._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    texts = ["a b c", "a b d"]
    docs_df = make_documents(spark, enumerate(texts))
    model = KneserNeyModel.train(
        docs_df, order=2, folder="viewfs://models/shared/bigrams"
    )
    expected = list(map(ReferenceKneserNeyModel(texts, 2).score, texts))
    assert score_texts(spark, model, texts) == pytest.approx(expected)


@pytest.mark.parametrize(
    "max_fan_out", [exchange.MAX_FAN_OUT, 20], ids=["direct", "relayed"]
)
def test_file_count_is_capped_regardless_of_shard_count(
    spark, training_texts, trigrams, tmp_path, monkeypatch, max_fan_out
):
    monkeypatch.setattr(exchange, "MAX_FAN_OUT", max_fan_out)
    monkeypatch.setattr(batches, "TEXT_BYTES_PER_SHARD", 1000)
    monkeypatch.setattr(language_model, "MAX_FILES", 3)
    model = KneserNeyModel.train(
        make_documents(spark, enumerate(training_texts)), folder=str(tmp_path)
    )
    assert model.orders[0].table.n_shards > 100
    assert len(list(tmp_path.glob("*-grams-*/part-*"))) == 3 * 3
    assert score_texts(spark, model, training_texts) == score_texts(
        spark, trigrams, training_texts
    )


@pytest.mark.parametrize(
    ("n_entries", "n_rows", "n_shards", "width"),
    [
        (10_000, 300, 1, 2),
        (70_000, 70_000, 1, 6),
        (10_000, 10_000, 40, 1),
        (50, 3, 300, 6),
    ],
)
def test_shards_are_memory_mapped_and_match_only_stored_hashes(
    tmp_path, n_entries, n_rows, n_shards, width
):
    hashes, missing_hashes = np.sort(
        arrays.mix64(np.arange(2 * n_entries)).reshape(2, -1)
    )
    counts = (np.arange(n_entries) % n_rows)[:, None] + 2**40 * np.arange(1, width + 1)
    shard_ids = arrays.hash_to_shard(hashes, n_shards)
    for shard_id in np.unique(shard_ids).tolist():
        in_shard = shard_ids == shard_id
        with (tmp_path / f"part-{shard_id * 3 // n_shards}").open("ab") as file:
            file.write(
                encode_shard(hashes[in_shard], counts[in_shard], n_shards) + b"\n"
            )
    shards = MappedShards(tmp_path.iterdir(), n_shards, width)
    assert not any(
        buffer.flags.owndata or buffer.flags.writeable for buffer in shards.files
    )
    assert not shards.lookup(missing_hashes).any()
    assert np.array_equal(shards.lookup(hashes)[:-1], counts)
