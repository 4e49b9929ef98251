"""Rule-based quality filtering at the document and host level.

A document is rejected if it fails any rule or if its host's documents mostly fail, because pages
from a spam site are rarely good even when they pass the rules. Each host's failure rate is shrunk
towards a beta prior fitted to all hosts, so a small host is not rejected over a few bad pages.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlab.llm import arrays
from meterlab.llm.batches import Columns, measure_texts
from meterlab.llm.texts import doc_id, select_ids_and_texts, text_or_empty
from meterlab.llm.words import Words
from meterlab.operators.joins import skew_aware_lookup, lookup
from meterlab.sources.scratch import store

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3
SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

# Bounds on the prior strength, as a pseudo-count of documents per host.
MIN_PRIOR_STRENGTH, MAX_PRIOR_STRENGTH = 2, 1000


@dataclass(frozen=True)
class QualityThresholds:
    """Quality thresholds for documents and hosts. A value equal to its threshold passes."""

    min_words: int = 50
    max_repeat_word_pct: int = 50
    max_dup_line_pct: int = 50
    max_symbols_per_100_words: int = 25
    min_mean_word_length: int = 2
    max_mean_word_length: int = 20
    max_host_failure_rate: float = 0.5
    host_margin_in_deviations: float = 2.0

    def failures(self) -> dict[str, Column]:
        """Map each rule name to its failure condition over the signal columns."""
        n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeats = map(
            F.col, SIGNALS
        )
        return {
            "too_short": n_words < self.min_words,
            "repeated_words": 100 * n_repeats > self.max_repeat_word_pct * n_words,
            "repeated_lines": 100 * n_dup_lines > self.max_dup_line_pct * n_lines,
            "symbols": 100 * n_symbols > self.max_symbols_per_100_words * n_words,
            "word_length": ~word_chars.between(
                self.min_mean_word_length * n_words, self.max_mean_word_length * n_words
            ),
        }


def evaluate_documents(
    docs: DataFrame,
    host: str = "source",
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Compute quality signals on each row's full text and flag whether the row is kept.

    Returns ``doc_id``, the ``SIGNALS``, the names of the ``failed_rules``, ``host_failure_rate``,
    ``host_kept``, ``kept`` and a ``row_hash`` that distinguishes rows with the same id. A null or
    empty text has no words and fails as too short. Rows with a null host are evaluated on document
    rules only and have a null host failure rate. Duplicate rows all count, and ids pass through,
    including nulls. Empty input returns no rows.
    """
    host_key = F.when(F.col(host).isNotNull(), F.xxhash64(host)).alias("host_key")
    texts = select_ids_and_texts(docs, host_key, _row_hash(host).alias("row_hash"))
    signals = measure_texts(
        texts, _compute_signals, ", ".join(f"{name} long" for name in SIGNALS)
    )
    failed_rules = [
        F.when(condition, name) for name, condition in thresholds.failures().items()
    ]
    rule_results = store(
        signals.withColumn("failed_rules", F.array_compact(F.array(*failed_rules)))
    )

    has_failures = F.size("failed_rules") > 0
    by_host = rule_results.filter(F.col("host_key").isNotNull()).groupBy("host_key")
    host_counts = by_host.agg(
        F.count("*").alias("n_docs"), F.count_if(has_failures).alias("n_failed")
    )
    host_results = evaluate_hosts(store(host_counts), thresholds).drop(
        "n_docs", "n_failed"
    )
    joined = skew_aware_lookup(
        rule_results, host_results, ["host_key"], "left", ["row_hash"]
    ).drop("host_key")
    return joined.fillna({"host_kept": True}).withColumn(
        "kept", F.col("host_kept") & ~has_failures
    )


def drop_rejected(
    docs: DataFrame,
    host: str = "source",
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows kept by :func:`evaluate_documents`, with all their columns unchanged."""
    evaluated = evaluate_documents(docs, host, thresholds)
    id_hash = F.xxhash64(doc_id()).alias("id_hash")
    rejected = store(evaluated.filter(~F.col("kept")).select(id_hash, "row_hash"))
    rows = docs.select(
        F.struct("*").alias("row"), id_hash, _row_hash(host).alias("row_hash")
    )
    return lookup(rows, rejected, ["id_hash", "row_hash"], "anti").select("row.*")


def evaluate_hosts(
    host_counts: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Add ``host_failure_rate`` (posterior mean) and ``host_kept`` from ``n_docs`` and ``n_failed``.

    A host is rejected if its rate exceeds both the threshold and the prior mean by more than the
    configured margin, measured in posterior standard deviations.
    """
    prior_mean, prior_strength = fit_beta_prior(host_counts)
    posterior_strength = F.col("n_docs") + prior_strength
    posterior_mean = (
        F.col("n_failed") + prior_mean * prior_strength
    ) / posterior_strength
    posterior_std = F.sqrt(
        posterior_mean * (1 - posterior_mean) / (posterior_strength + 1)
    )
    lower_bound = posterior_mean - thresholds.host_margin_in_deviations * posterior_std
    is_kept = lower_bound <= max(thresholds.max_host_failure_rate, prior_mean)
    return host_counts.withColumns(
        {"host_failure_rate": posterior_mean, "host_kept": is_kept}
    )


def fit_beta_prior(host_counts: DataFrame) -> tuple[float, float]:
    """Fit a beta prior to host failure rates and return its mean and strength (alpha + beta).

    Uses the method of moments: between-host variance is the observed variance not explained by
    sampling noise. Hosts are weighted equally, so the largest does not dominate the prior.
    """
    failure_rate = F.col("n_failed") / F.col("n_docs")
    moments = host_counts.agg(
        F.avg(failure_rate), F.var_pop(failure_rate), F.avg(1 / F.col("n_docs"))
    )
    mean, variance, mean_inverse_count = moments.first()
    if not variance or mean_inverse_count == 1:
        return mean or 0.0, MAX_PRIOR_STRENGTH
    correlation = (variance / (mean * (1 - mean)) - mean_inverse_count) / (
        1 - mean_inverse_count
    )
    strength = 1 / correlation - 1 if correlation > 0 else MAX_PRIOR_STRENGTH
    return mean, min(max(strength, MIN_PRIOR_STRENGTH), MAX_PRIOR_STRENGTH)


def _row_hash(host: str) -> Column:
    return F.xxhash64(doc_id(), text_or_empty(), host)


def _compute_signals(texts: pa.Array) -> Columns:
    words = Words(texts)
    is_continuation_byte = words.content >> 6 == 0b10
    is_symbol = np.isin(words.content, list(SYMBOLS), kind="sort")
    n_excluded_bytes = arrays.count_per_segment(
        words.is_space | is_continuation_byte, words.text_offsets
    )
    is_repeat = words.in_repeated_window(REPEAT_WINDOW)
    n_lines, n_distinct_lines = _count_lines(words)
    return {
        "n_words": words.counts,
        "word_chars": np.diff(words.text_offsets) - n_excluded_bytes,
        "n_symbols": arrays.count_per_segment(is_symbol, words.text_offsets),
        "n_lines": n_lines,
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": arrays.count_per_segment(is_repeat, words.offsets),
    }


def _count_lines(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines for each text."""
    line_offsets = np.append(0, np.flatnonzero(words.content == ord("\n")) + 1)
    has_word = np.diff(np.searchsorted(words.starts, line_offsets)) > 0
    starts = line_offsets[:-1][has_word]
    ends = line_offsets[1:][has_word]
    text_offsets = np.searchsorted(starts, words.text_offsets)
    text_indices = arrays.owners(text_offsets)
    line_keys = words.hash_spans(starts, ends) + text_indices.view(np.uint64)
    _, unique_indices = np.unique(line_keys, return_index=True)
    return np.diff(text_offsets), np.bincount(
        text_indices[unique_indices], minlength=len(words.counts)
    )
