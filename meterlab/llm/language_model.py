"""An interpolated modified Kneser-Ney n-gram model for scoring document perplexity.

See Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language Modeling" (1998).
Each document is treated as one sentence: a start token, its ASCII-lowercased words, an end token.

Orders are counted from highest to lowest without pruning, each with one pass and one shuffle of
hashes. Lower orders need continuation counts: the number of *distinct* longer n-grams that extend
each n-gram. Each occurrence of a longer n-gram is therefore weighted by 1 / count, looked up in the
order just computed, so that its occurrences sum to one. N-grams are never grouped by context, and
pre-aggregating within each batch prevents frequent words from causing skew.
"""

import uuid
from dataclasses import asdict, dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlab.llm import arrays, batches
from meterlab.llm.batches import Columns
from meterlab.llm.exchange import Exchange, Records
from meterlab.llm.hash_arrays import MAX_FILES, SHARD_SCHEMA, HashArrays, encode_shard
from meterlab.llm.texts import select_ids_and_texts
from meterlab.llm.words import Words
from meterlab.sources import storage

# Column indices into an n-gram's counts. The adjusted count is its number of distinct predecessors,
# or its raw count if it cannot have any. The context columns hold the sum of its successors'
# adjusted counts and how many of those are 1, 2 and 3+. The highest order stores only the raw count.
COUNT = 0
FOLLOWER_TOTAL = 1
FOLLOWERS = slice(2, 5)
ADJUSTED = -1
_FULL_WIDTH = 6

# Discounts for counts of 1, 2 and 3+, used when the data is too sparse to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_START_MARK, _END_TOKEN = 1, 2
_METADATA_FILE = "model.json"
_SCORE_SCHEMA = (
    "n_tokens long, n_known long, unigram_score double, score double, perplexity double"
)


@dataclass(frozen=True)
class NgramOrder:
    """The count table and aggregate statistics for one n-gram order."""

    table: HashArrays
    n_occurrences: int
    n_distinct: int
    adjusted_total: int
    counts_of_counts: list[int]

    @property
    def discounts(self) -> np.ndarray:
        """The discounts for adjusted counts of 0, 1, 2 and 3+."""
        n1, n2, *_ = n = self.counts_of_counts
        if all(n):
            ratio = n1 / (n1 + 2 * n2)
            estimates = [k - (k + 1) * ratio * n[k] / n[k - 1] for k in (1, 2, 3)]
            if min(estimates) > 0:
                return np.array([0, *estimates])
        return np.array([0, *FALLBACK_DISCOUNTS])

    def discounted(self, counts: np.ndarray) -> np.ndarray:
        """Return the adjusted n-gram counts minus their discounts."""
        return counts[:, ADJUSTED] - self.discounts[np.minimum(counts[:, ADJUSTED], 3)]

    def weights(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each context's normalization factor and lower-order backoff weight."""
        totals = contexts[..., FOLLOWER_TOTAL]
        scale = 1 / np.maximum(totals, 1)
        discount_mass = contexts[..., FOLLOWERS] @ self.discounts[1:]
        return scale, np.where(totals > 0, discount_mass * scale, 1)

    def as_followers(self) -> np.ndarray:
        """Return the counts for the empty context, which has every unigram as a successor."""
        n1, n2, *_ = self.counts_of_counts
        counts = np.zeros(_FULL_WIDTH, np.int64)
        counts[FOLLOWER_TOTAL] = self.adjusted_total
        counts[FOLLOWERS] = n1, n2, self.n_distinct - n1 - n2
        return counts


@dataclass(frozen=True)
class KneserNeyModel:
    """A trained model. ``orders[0]`` holds the unigrams."""

    orders: list[NgramOrder]

    @classmethod
    def train(cls, docs: DataFrame, order: int = 3, folder: str | None = None) -> Self:
        """Train a model on ``docs``, which is scanned once per order and must be deterministic.

        Pass a new ``folder`` to persist the model for :meth:`load`; otherwise it lasts only for
        the application. Duplicate rows are counted, and null or empty text counts as just an end
        token. Empty input gives a model that assigns probability one to the unknown word.
        """
        if order < 1:
            raise ValueError("The order must be at least 1.")
        spark = docs.sparkSession
        folder = folder or storage.create_scratch_dir(spark, "language-model")
        texts = select_ids_and_texts(docs).select("text")
        n_shards = batches.shard_count(texts)
        orders: list[NgramOrder] = []
        for length in range(order, 0, -1):
            longer = orders[0].table if orders else None
            orders.insert(0, _count_ngrams(texts, length, longer, folder, n_shards))
        storage.create_json(
            spark, f"{folder}/{_METADATA_FILE}", [asdict(item) for item in orders]
        )
        return cls(orders)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load the model that :meth:`train` wrote to ``folder``."""
        return cls(
            [
                NgramOrder(
                    **{
                        **fields,
                        "table": HashArrays(**fields["table"]).distribute(spark),
                    }
                )
                for fields in storage.read_json(spark, f"{folder}/{_METADATA_FILE}")
            ]
        )

    @property
    def n_tokens(self) -> int:
        """The number of words and end tokens in the training data."""
        return self.orders[0].n_occurrences

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each row's full text without a shuffle. Null text is treated as empty.

        Returns ``doc_id`` (unchanged), ``n_tokens`` (words plus the end token), ``n_known``
        (in-vocabulary tokens), ``score`` (log10 probability), per-token ``perplexity``, and the
        baseline ``unigram_score`` (log10 probability under add-one smoothed word counts).
        """
        texts = select_ids_and_texts(docs)
        max_bytes = batches.TEXT_BYTES_PER_BLOCK_BATCH
        return batches.measure_texts(texts, self._score_texts, _SCORE_SCHEMA, max_bytes)

    def _score_texts(self, texts: pa.Array) -> Columns:
        tokens = _Tokens(texts)
        unigrams = self.orders[0]
        vocab_size = unigrams.n_distinct + 1
        counts, row_ids = tokens.look_up(unigrams.table, 1)
        word_counts = counts[:, COUNT][row_ids]

        scale, backoff = unigrams.weights(unigrams.as_followers())
        probs = (scale * unigrams.discounted(counts) + backoff / vocab_size)[row_ids]
        for length, order in enumerate(self.orders[1:], 2):
            scale, backoff = (
                weights[row_ids[:-1]] for weights in order.weights(counts)
            )
            counts, row_ids = tokens.look_up(order.table, length)
            probs[1:] = (
                scale * order.discounted(counts)[row_ids[1:]] + backoff * probs[1:]
            )

        n_tokens = np.diff(tokens.offsets) - 1
        scores = tokens.log10_products(probs)
        unigram_probs = (word_counts + 1) / (self.n_tokens + vocab_size)
        return {
            "n_tokens": n_tokens,
            "n_known": arrays.count_per_segment(word_counts > 0, tokens.offsets),
            "unigram_score": tokens.log10_products(unigram_probs),
            "score": scores,
            "perplexity": 10 ** (-scores / n_tokens),
        }


class _Tokens:
    """Token hashes for a batch of texts, including the start and end tokens."""

    def __init__(self, texts: pa.Array):
        words = Words(texts, lower=True)
        self.offsets = arrays.lengths_to_offsets(words.counts + 2)
        self.positions = arrays.positions(self.offsets)
        self.hashes = np.full(self.offsets[-1], _END_TOKEN, np.uint64)
        self.hashes[self.offsets[:-1]] = _START_MARK
        self.hashes[arrays.concat_ranges(self.offsets[:-1] + 1, words.counts)] = (
            words.hashes
        )

    def ngrams(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the tokens that end an n-gram of this length, and the n-gram hashes."""
        hashes = self.hashes
        for shift in range(1, length):
            hashes = arrays.mix64(hashes[:-1]) + self.hashes[shift:]
        end_mask = self.positions >= length - 1
        return end_mask, hashes[end_mask[length - 1 :]]

    def look_up(self, table: HashArrays, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return counts (zeros if unseen) and the row index of the n-gram ending at each token."""
        end_mask, hashes = self.ngrams(length)
        distinct, inverse = arrays.distinct_hashes(hashes)
        row_ids = np.full(len(self.hashes), len(distinct))
        row_ids[end_mask] = inverse
        return table.lookup(distinct), row_ids

    def log10_products(self, probs: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each text, conditioned on its start token."""
        log_probs = np.where(self.positions > 0, np.log10(probs), 0)
        return np.add.reduceat(log_probs, self.offsets[:-1])


def _count_ngrams(
    texts: DataFrame, length: int, longer: HashArrays | None, folder: str, n_shards: int
) -> NgramOrder:
    width = _FULL_WIDTH if longer else 1
    fields = {"hashes": np.uint64, "counts": (np.float32, (width,))}
    by_hash = Exchange(n_shards, fields, compressed=["counts"])
    mapper = partial(_count_batch, length=length, longer=longer, by_hash=by_hash)
    blocks = batches.map_text_batches(
        texts, mapper, by_hash.schema, batches.TEXT_BYTES_PER_BLOCK_BATCH
    )
    reducer = partial(_sum_shard, n_shards=n_shards)
    shards = by_hash.reduce(blocks, reducer, SHARD_SCHEMA, MAX_FILES)
    table = HashArrays.write(
        shards, f"{folder}/{length}-grams-{uuid.uuid4().hex}", n_shards, width
    )

    count = F.col("counts")[COUNT]
    adjusted = F.element_at("counts", ADJUSTED)
    terms = [count, adjusted > 0, adjusted, *(adjusted == k for k in (1, 2, 3, 4))]
    sums = [
        F.coalesce(F.sum(term.cast("long") * F.col("n_entries")), F.lit(0))
        for term in terms
    ]
    totals = table.histogram(texts.sparkSession).agg(*sums).first()
    return NgramOrder(table, *totals[:3], counts_of_counts=list(totals[3:]))


def _count_batch(
    batch: pa.RecordBatch, length: int, longer: HashArrays | None, by_hash: Exchange
) -> Columns:
    tokens = _Tokens(batch["text"])
    is_predicted = tokens.positions > 0
    end_mask, hashes = tokens.ngrams(length)
    distinct, inverse = arrays.distinct_hashes(hashes)

    def sum_by_ngram(values: np.ndarray) -> np.ndarray:
        return np.bincount(inverse, values[end_mask], len(distinct))

    counts = np.empty((len(distinct), _FULL_WIDTH if longer else 1), np.float32)
    counts[:, COUNT] = sum_by_ngram(is_predicted)
    if longer:
        longer_counts, row_ids = tokens.look_up(longer, length + 1)
        weights = 1 / np.maximum(longer_counts[:, COUNT], 1)[row_ids]
        counts[:, ADJUSTED] = sum_by_ngram(is_predicted * weights)
        next_weights = np.roll(weights, -1)
        next_adjusted = np.roll(longer_counts[:, ADJUSTED][row_ids], -1)
        counts[:, FOLLOWER_TOTAL] = sum_by_ngram(next_adjusted * next_weights)
        for k, column in enumerate(counts[:, FOLLOWERS].T, 1):
            column[:] = sum_by_ngram((np.minimum(next_adjusted, 3) == k) * next_weights)
    shards = arrays.hash_to_shard(distinct, by_hash.n_shards)
    return by_hash.send({"shard": shards, "hashes": distinct, "counts": counts})


def _sum_shard(parts: Records, n_shards: int) -> Columns:
    hashes, inverse = arrays.distinct_hashes(parts["hashes"])
    counts = np.empty((len(hashes), parts["counts"].shape[1]), np.int64)
    for sums, column in zip(counts.T, parts["counts"].T):
        sums[:] = np.rint(np.bincount(inverse, column))
    return {"content": [encode_shard(hashes, counts, n_shards)]}
