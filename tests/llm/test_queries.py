"""Tests for the predefined queries against the sample tables."""

import html
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from meterlab.llm import equivalent_sql, queries
from tests.compare import assert_same_rows
from tests.llm.corpora import run_duckdb_query, lower, collect_sorted_rows, words_of


@pytest.fixture(scope="module")
def folder(sample_data):
    return sample_data("sf0.01")


@pytest.fixture(scope="module")
def texts(folder):
    return (
        pd.read_parquet(f"{folder}/documents.parquet")
        .set_index("doc_id")["text"]
        .to_dict()
    )


def assign_fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds


@pytest.mark.parametrize(
    ("query", "statement", "table"),
    [
        (queries.line_dedup, equivalent_sql.LINE_DEDUP, "documents"),
        (queries.minhash_dedup, equivalent_sql.MINHASH_DEDUP, "documents"),
        (queries.substring_dedup, equivalent_sql.SUBSTRING_DEDUP, "documents"),
        (queries.embedding_dedup, equivalent_sql.EMBEDDING_DEDUP, "embeddings"),
    ],
    ids=["lines", "minhash", "substrings", "embeddings"],
)
def test_query_matches_equivalent_sql(spark, folder, query, statement, table):
    assert_same_rows(query(spark, folder), run_duckdb_query(statement, folder, table))


def test_html_extraction_returns_article_text(spark, folder):
    expected = []
    for page in pd.read_parquet(f"{folder}/pages.parquet").itertuples():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1].replace(
            "<b>", ""
        )
        blocks = (
            " ".join(words_of(html.unescape(part)))
            for part in re.split("<.*?>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page.page_id, text, len(text)))
    extracted_df = queries.html_extraction(spark, folder)
    assert collect_sorted_rows(extracted_df, "page_id", "text", "n_chars") == sorted(
        expected
    )


def test_language_model_is_fit_on_training_folds_only(spark, folder, texts):
    tokens_by_doc = {
        doc_id: [*words_of(lower(text)), None] for doc_id, text in texts.items()
    }
    train_counts = Counter(
        token
        for n, tokens in tokens_by_doc.items()
        if assign_fold(n, 7) != 2
        for token in tokens
    )
    n_train_tokens = train_counts.total()
    rows = queries.language_model_scores(spark, folder).collect()
    assert len(rows) == len(texts)
    for row in rows:
        counts = [train_counts[token] for token in tokens_by_doc[row.doc_id]]
        baseline_score = sum(
            math.log10((count + 1) / (n_train_tokens + len(train_counts) + 1))
            for count in counts
        )
        assert row[1:5] == (
            assign_fold(row.doc_id, 7) == 2,
            len(counts),
            np.count_nonzero(counts),
            n_train_tokens,
        )
        assert (
            row.base_score == pytest.approx(baseline_score)
            and -math.inf < row.score < 0
        )


def test_classifier_predicts_held_out_labels(spark, folder):
    labels_pdf = pd.read_parquet(f"{folder}/labels.parquet")
    scores_pdf = queries.quality_scores(spark, folder).toPandas()
    assert list(scores_pdf["held_out"]) == [
        assign_fold(doc_id, 4) == 2 for doc_id in scores_pdf["doc_id"]
    ]
    held_out_pdf = scores_pdf[scores_pdf["held_out"]].merge(labels_pdf)
    assert (held_out_pdf["predicted"] == held_out_pdf["quality"]).groupby(
        held_out_pdf["quality"]
    ).mean().min() > 0.9


def test_quality_rules_keep_good_documents_and_reject_bad_ones(spark, folder):
    labels_pdf = pd.read_parquet(f"{folder}/labels.parquet")
    result_pdf = queries.quality_rules(spark, folder).toPandas()
    base_failed = (result_pdf["n_words"] < 50) | (
        2 * result_pdf["n_repeat_words"] > result_pdf["n_words"]
    )
    assert (result_pdf["base_failed"] == base_failed).all() and not result_pdf["kept"][
        base_failed
    ].any()
    retention_rates = (
        result_pdf[~base_failed].merge(labels_pdf).groupby("quality")["kept"].mean()
    )
    assert retention_rates[1] > 0.99 and retention_rates[0] < 0.1


def test_source_mixing_preserves_total_word_count(spark, folder, texts):
    plan_pdf = queries.source_mixing(spark, folder).toPandas()
    n_words = sum(len(words_of(text)) for text in texts.values())
    assert (
        plan_pdf["size"].sum()
        == n_words
        == pytest.approx(plan_pdf["taken"].sum(), abs=10)
    )


def test_packed_piece_checksums_match_token_ids(spark, folder, texts):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    token_ids_by_doc = {
        doc_id: [*tokenizer.encode(text).ids, 2] for doc_id, text in texts.items()
    }
    n_tokens = sum(map(len, token_ids_by_doc.values()))
    pieces = queries.sequence_packing(spark, folder).collect()
    for piece in pieces:
        token_ids = token_ids_by_doc[piece.doc_id][
            piece.start : piece.start + piece.length
        ]
        assert piece.ids_crc32 == zlib.crc32(np.array(token_ids, "<u4"))
    assert sum(piece.length for piece in pieces) == n_tokens
    assert len({piece.sequence_id for piece in pieces}) <= 1.01 * n_tokens / 1024
