"""Word shingle sets stored as sorted 64-bit hashes, with two sketches for similarity search.

Each *half key* is a hash of several MinHash values. The *parity bitmap* has one bit per hash
bucket, set if the bucket holds an odd number of shingles. The Hamming distance between two bitmaps
is a lower bound on the size of their sets' symmetric difference, so it prunes candidate pairs with
no false negatives; see Sandes, Teodoro and Melo, "Bitmap Filter: Speeding up Exact Set Similarity
Joins" (2020).
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from meterlab.llm import arrays
from meterlab.llm.words import Words

MIN_BITMAP_BITS = 1024
BITMAP_BITS_PER_SHINGLE = 2


class ShingleSets:
    """The distinct ``width``-word shingles of each text, after ASCII lowercasing.

    A text shorter than ``width`` words forms a single shingle. A text with no words has none.
    """

    def __init__(self, texts: pa.Array, width: int):
        words = Words(texts, lower=True)
        widths = np.minimum(words.counts, width)
        n_windows = np.where(words.counts > 0, words.counts - widths + 1, 0)
        starts = arrays.concat_ranges(words.offsets[:-1], n_windows)
        hashes = words.window_hashes(starts, np.repeat(widths, n_windows))
        offsets = arrays.lengths_to_offsets(n_windows)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()

        is_first = np.ones(len(hashes) + 1, bool)
        is_first[1:-1] = hashes[1:] != hashes[:-1]
        is_first[offsets] = True
        self.hashes = hashes[is_first[:-1]]
        self.sizes = n_windows - arrays.count_per_segment(~is_first, offsets)
        self.offsets = arrays.lengths_to_offsets(self.sizes)

    def digests(self) -> pa.Array:
        """Return a 16-byte digest per set. Equal sets have equal digests."""
        sums = [
            self._reduce(np.add, hashes)
            for hashes in (self.hashes, arrays.mix64(self.hashes))
        ]
        return arrays.to_binary(np.column_stack(sums), np.arange(len(self.offsets)))

    def half_keys(self, n_keys: int, minhashes_per_key: int) -> np.ndarray:
        """Return one row of LSH keys per set.

        For sets with Jaccard similarity J, a key matches with probability J ** minhashes_per_key.
        """
        values = (self.hashes >> 32).astype(np.uint32)
        seeds = arrays.mix64(np.arange(2 * n_keys * minhashes_per_key)).astype(
            np.uint32
        )
        keys = np.empty((len(self.sizes), n_keys), np.uint64)
        for key_index, hash_params in enumerate(
            seeds.reshape(n_keys, minhashes_per_key, 2)
        ):
            key = arrays.mix64(np.full(len(self.sizes), key_index))
            for factor, shift in hash_params:
                key = arrays.mix64(
                    key + self._reduce(np.minimum, values * (factor | 1) + shift)
                )
            keys[:, key_index] = key
        return keys

    def parity_bitmaps(self) -> pa.Array:
        """Return each set's parity bitmap, sized to a power of two that grows with the set."""
        min_bits = np.maximum(self.sizes * BITMAP_BITS_PER_SHINGLE, MIN_BITMAP_BITS)
        n_bits = 2 ** np.ceil(np.log2(min_bits)).astype(np.int64)
        offsets = arrays.lengths_to_offsets(n_bits)
        buckets = self.hashes.view(np.int64) & np.repeat(n_bits - 1, self.sizes)
        counts = np.bincount(
            np.repeat(offsets[:-1], self.sizes) + buckets, minlength=offsets[-1]
        )
        return arrays.to_binary(np.packbits(counts.astype(np.uint8) & 1), offsets // 8)

    def _reduce(self, operation: np.ufunc, values: np.ndarray) -> np.ndarray:
        results = np.zeros(len(self.sizes), values.dtype)
        results[self.sizes > 0] = operation.reduceat(
            values, self.offsets[:-1][self.sizes > 0]
        )
        return results


def fold_bitmaps(bitmaps: Sequence[bytes]) -> np.ndarray:
    """XOR-fold parity bitmaps to the length of the shortest and stack them as matrix rows."""
    word_arrays = [np.frombuffer(bitmap, np.uint64) for bitmap in bitmaps]
    length = min(map(len, word_arrays))
    return np.array(
        [np.bitwise_xor.reduce(words.reshape(-1, length)) for words in word_arrays]
    )
