import random

import numpy as np
import pytest

from meterlab.llm.attention import (
    AttentionNetwork,
    ForwardPass,
    TrainingConfig,
    Weights,
)
from meterlab.llm.passages import PASSAGE_WORDS
from meterlab.llm.quality_classifier import QualityClassifier
from tests.builders import make_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    collect_sorted_rows,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def text_with_one_bad_passage(seed, bad_index):
    passages = [generate_text((seed, i), PASSAGE_WORDS) for i in range(12)]
    if bad_index is not None:
        passages[bad_index] = passages[bad_index].upper().replace(" ", "!! ")
    return "\n".join(passages)


@pytest.fixture(scope="module")
def planted(spark):
    rng = random.Random(0)
    bad_indices = [
        rng.randrange(12) if rng.random() < 0.4 else None for _ in range(260)
    ]
    docs_df = make_documents(
        spark,
        [
            (n, text_with_one_bad_passage(n, index))
            for n, index in enumerate(bad_indices)
        ],
    )
    label_rows = [(n, int(index is None)) for n, index in enumerate(bad_indices[:160])]
    labels_df = make_df(
        spark,
        LABELS_SCHEMA,
        [*label_rows, *label_rows[:5], (None, 1), (200, None), (999, 0)],
    )
    return bad_indices, docs_df, labels_df


@pytest.fixture(scope="module")
def classifier(planted):
    return QualityClassifier.train(*planted[1:])


def test_attention_identifies_bad_passage_in_held_out_documents(planted, classifier):
    bad_indices, docs_df, _ = planted
    for doc_id, score, n_passages, key_passage in collect_sorted_rows(
        classifier.score(docs_df)
    )[160:]:
        assert n_passages == 12
        assert (score >= 0.7) == (bad_indices[doc_id] is None)
        assert bad_indices[doc_id] in (None, key_passage)


def test_long_documents_are_scored_without_truncation(spark, classifier):
    clean_text = generate_text("long", 2000 * PASSAGE_WORDS)
    docs_df = make_documents(
        spark,
        [(0, clean_text), (1, f"{clean_text} {text_with_one_bad_passage(1, 11)}")],
    )
    (_, clean_score, *_), (_, noisy_score, n_passages, key_passage) = (
        collect_sorted_rows(classifier.score(docs_df))
    )
    assert noisy_score < clean_score and key_passage == n_passages - 1 == 2011


def test_edge_case_scores_are_valid_and_match_after_save_and_load(
    spark, classifier, tmp_path
):
    classifier.save(spark, str(tmp_path / "model.json"))
    loaded_model = QualityClassifier.load(spark, str(tmp_path / "model.json"))
    docs_df = make_documents(
        spark, [*enumerate(EDGE_CASE_TEXTS), (None, "one"), (None, "one")]
    )
    scores = [row[1] for row in collect_sorted_rows(loaded_model.score(docs_df))]
    assert scores == pytest.approx(
        [row[1] for row in collect_sorted_rows(classifier.score(docs_df))]
    )
    assert len(scores) == 12 and all(0 <= score <= 1 for score in scores)
    assert scores[:4] == pytest.approx([scores[0]] * 4) and scores[4] == pytest.approx(
        scores[-1]
    )


def test_training_sample_respects_limits_regardless_of_partitioning(
    planted, monkeypatch
):
    _, docs_df, labels_df = planted
    samples = []
    monkeypatch.setattr(
        AttentionNetwork, "fit", lambda passages, *_: samples.append(passages)
    )
    QualityClassifier.train(docs_df, labels_df, max_documents=8)
    QualityClassifier.train(docs_df.repartition(7), labels_df, max_passages=100)
    assert len(samples[0]) == 8 * 12 and np.array_equal(*samples)


def test_train_and_score_handle_empty_input(spark):
    untrained_model = QualityClassifier.train(
        make_documents(spark, []), make_df(spark, LABELS_SCHEMA, [])
    )
    assert collect_sorted_rows(
        untrained_model.score(make_documents(spark, [(1, "a")])), "score"
    ) == [(0.5,)]
    assert untrained_model.score(make_documents(spark, [])).count() == 0


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = Weights.initial(5, TrainingConfig(n_hidden=4, n_attention=3), rng)
    weights = Weights(*(rng.normal(size=layer.shape) for layer in initial_weights))
    inputs = rng.normal(size=(9, 5))
    offsets = np.array([0, 1, 4, 9])
    labels = np.array([1, 0, 1])

    def compute_loss():
        probs = ForwardPass(weights, inputs, offsets).chances
        return -np.log(np.where(labels, probs, 1 - probs)).mean()

    for layer, gradients in zip(
        weights, ForwardPass(weights, inputs, offsets).gradients(labels)
    ):
        for index in np.ndindex(layer.shape):
            base_loss = compute_loss()
            layer[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradients[index], abs=1e-5
            )
            layer[index] -= 1e-7
