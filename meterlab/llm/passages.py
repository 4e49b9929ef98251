"""Split texts into passages and encode each as a fixed-length feature vector."""

import numpy as np
import pyarrow as pa

from meterlab.llm import arrays
from meterlab.llm.words import Words

PASSAGE_WORDS = 64

# Non-ASCII bytes fall into the last byte bin, and long words into the last length bin.
_BYTE_BINS = 129
_LENGTH_BINS = 16
_WORD_BINS = 64
_N_SHARES = 4
N_FEATURES = _BYTE_BINS + _LENGTH_BINS + _WORD_BINS + _N_SHARES

_PHRASE_WORDS = 3


def encode_passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and each text's passage offsets.

    Each text is split evenly into passages of at most ``PASSAGE_WORDS`` words; a text without words
    yields one all-zero passage. Features are the square roots of: normalized histograms of bytes,
    word lengths and word hashes; the fractions of words repeated in the passage, repeated
    consecutively, or in an n-gram repeated in the text; and passage length relative to the maximum.
    """
    words = Words(texts)
    n_passages = np.maximum(-(-words.counts // PASSAGE_WORDS), 1)
    offsets = arrays.lengths_to_offsets(n_passages)
    scaled_positions = arrays.positions(words.offsets) * n_passages[words.owners]
    passage_ids = offsets[words.owners] + scaled_positions // words.counts[words.owners]
    word_lengths = words.ends - words.starts

    def histogram(row_indices: np.ndarray, bins: np.ndarray, n_bins: int) -> np.ndarray:
        flat_indices = row_indices * n_bins + np.minimum(bins, n_bins - 1)
        counts = np.bincount(flat_indices, minlength=offsets[-1] * n_bins).reshape(
            -1, n_bins
        )
        return (counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)).astype(
            np.float32
        )

    passage_word_keys = words.hashes + passage_ids.view(np.uint64)
    is_repeat, is_consecutive_repeat = np.zeros((2, len(words)), bool)
    is_repeat[arrays.find_duplicate_indices(passage_word_keys)] = True
    is_consecutive_repeat[1:] = passage_word_keys[1:] == passage_word_keys[:-1]
    repeat_masks = (
        is_repeat,
        is_consecutive_repeat,
        words.in_repeated_window(_PHRASE_WORDS),
    )
    fractions = [
        histogram(
            np.repeat(passage_ids, word_lengths),
            words.content[~words.is_space],
            _BYTE_BINS,
        ),
        histogram(passage_ids, word_lengths - 1, _LENGTH_BINS),
        histogram(
            passage_ids, arrays.hash_to_shard(words.hashes, _WORD_BINS), _WORD_BINS
        ),
        *(histogram(passage_ids, mask, 2)[:, 1:] for mask in repeat_masks),
        np.bincount(passage_ids, minlength=offsets[-1])[:, None] / PASSAGE_WORDS,
    ]
    return np.sqrt(np.hstack(fractions, dtype=np.float32)), offsets
