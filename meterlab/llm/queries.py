"""Corpus operators with standard settings, each reading a directory of Parquet tables.

Results are compact per-document rows, with digests in place of texts and token ids.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlab.llm.embedding_dedup import find_near_duplicate_vectors
from meterlab.llm.html_extraction import extract_main_text
from meterlab.llm.language_model import KneserNeyModel
from meterlab.llm.line_dedup import drop_frequent_lines
from meterlab.llm.minhash_dedup import MinHashConfig, find_near_duplicate_groups
from meterlab.llm.mixing import MixConfig, cyclic_weights, plan_mix
from meterlab.llm.packing import SMALL_BATCH_CONF, pack_documents, unpack
from meterlab.llm.quality_classifier import QualityClassifier
from meterlab.llm.quality_rules import evaluate_documents
from meterlab.llm.substring_dedup import remove_repeats
from meterlab.llm.texts import in_fold, normalize_whitespace
from meterlab.runtime import default_settings
from meterlab.sources.inputs import table_path
from meterlab.sources.scratch import store

STANDARD_MIX = MixConfig(cyclic_weights([1, 2, 3]), budget_share=1.0, max_epochs=3)
TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 2
SEQUENCE_TOKENS = 1024
MIN_QUALITY_SCORE = 0.7


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents."""
    deduped = drop_frequent_lines(
        read_corpus_table(spark, data_dir), min_docs=10, min_length=1
    )
    return deduped.select(
        "row.doc_id", "n_lines", "n_dropped", _kept_sha256(F.col("text"))
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    articles = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return articles.select("page_id", "url", "text", n_chars, "path", "by_consensus")


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate embeddings connected by a cosine similarity of at least 0.95."""
    return find_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model trained on six of seven corpus folds."""
    docs = read_corpus_table(spark, data_dir)
    held_out = in_fold(2, n_folds=7)
    model = KneserNeyModel.train(docs.filter(~held_out), order=3)
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a quality classifier trained on three of four label folds."""
    docs = read_corpus_table(spark, data_dir)
    held_out = in_fold(2, n_folds=4)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    scores = QualityClassifier.train(docs, labels, "quality").score(docs)
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents connected by a word-bigram Jaccard similarity of at least 0.8."""
    config = MinHashConfig(shingle_words=2, threshold=0.8)
    return find_near_duplicate_groups(read_corpus_table(spark, data_dir), config)


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token training sequences and return each piece's position."""
    return build_packed_pieces(read_corpus_table(spark, data_dir))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality signals and whether it and its source pass the rules."""
    basic_rules = F.lit(["too_short", "repeated_words"])
    return evaluate_documents(read_corpus_table(spark, data_dir), host="source").select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        F.arrays_overlap("failed_rules", basic_rules).alias("base_failed"),
        *("kept", "host_failure_rate", "host_kept"),
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan how many words to take from each document, cycling source weights 1, 2 and 3."""
    plan = plan_mix(read_corpus_table(spark, data_dir), STANDARD_MIX)
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 20-word windows that occurred earlier in the corpus."""
    deduped = remove_repeats(read_corpus_table(spark, data_dir), window=20)
    digest = _kept_sha256(normalize_whitespace(F.col("text")))
    return deduped.select("doc_id", "n_words", "n_removed", digest)


def build_packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` and return the pieces. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = unpack(
        pack_documents(docs, tokenizer_path, END_OF_DOCUMENT_ID, SEQUENCE_TOKENS)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    result = pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )
    with default_settings(docs.sparkSession, SMALL_BATCH_CONF):
        return store(result)


def read_corpus_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read ``documents``, ``labels``, ``pages`` or ``embeddings`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, table))


def _kept_sha256(text: Column) -> Column:
    return F.sha2(text, 256).alias("kept_sha256")
