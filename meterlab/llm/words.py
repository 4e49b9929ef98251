"""Vectorized word splitting and hashing for text batches, with no per-word Python objects."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from meterlab.llm import arrays

# Two unrelated odd bases for polynomial hashes modulo 2**64.
FIRST_BASE = 0xD1342543DE82EF95
SECOND_BASE = 0xAF251AF3B0F025B5

_LOW_BYTES = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


class Words:
    """A batch of texts split into words on ASCII whitespace. Null texts have no words.

    ``content`` holds the UTF-8 bytes of all texts, each followed by a line feed, and
    ``text_offsets`` holds their byte offsets. Word ``i`` is ``content[starts[i]:ends[i]]``, and
    text ``t`` covers word indices ``offsets[t]:offsets[t + 1]``.
    """

    def __init__(self, texts: pa.Array, lower: bool = False):
        texts = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", "\n"
        )
        self.content, self.text_offsets = arrays.from_binary(
            pc.ascii_lower(texts) if lower else texts, np.uint8
        )
        self.is_space = (self.content == 0x20) | (
            (self.content >= 0x09) & (self.content <= 0x0D)
        )
        boundaries = np.flatnonzero(np.diff(self.is_space, prepend=True))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return self.hash_spans(self.starts, self.ends)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return arrays.owners(self.offsets)

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each span of ``content``, reading eight bytes at a time."""
        padded = np.concatenate([self.content, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.content), "<u8", padded, strides=1)

        def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            chunks = uint64_view[positions] & _LOW_BYTES[np.minimum(remaining, 8)]
            return arrays.mix64(
                chunks + remaining.view(np.uint64) * arrays.GOLDEN_GAMMA
            )

        lengths = ends - starts
        hashes = hash_chunks(starts, lengths)
        long_spans = np.flatnonzero(lengths > 8)
        n_chunks = (lengths[long_spans] - 1) // 8
        offsets = arrays.lengths_to_offsets(n_chunks)
        positions = np.repeat(starts[long_spans] + 8, n_chunks) + 8 * arrays.positions(
            offsets
        )
        tail_hashes = hash_chunks(
            positions, np.repeat(ends[long_spans], n_chunks) - positions
        )
        hashes[long_spans] += np.add.reduceat(tail_hashes, offsets[:-1])
        return hashes

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every ``width``-word window that fits within one text."""
        return arrays.concat_ranges(
            self.offsets[:-1], np.maximum(self.counts - width + 1, 0)
        )

    def window_hashes(
        self, starts: np.ndarray, width: int | np.ndarray, base: int = FIRST_BASE
    ) -> np.ndarray:
        """Compute the Rabin-Karp hash of the ``width``-word window at each index in ``starts``.

        The hash is the difference of two prefix sums of ``hash * base ** position``, divided by
        the power at the window's start, so the cost is independent of window width.
        """
        powers = np.cumprod(np.full(len(self), base, np.uint64))
        inverse_powers = np.cumprod(np.full(len(self), pow(base, -1, 2**64), np.uint64))
        prefixes = np.cumulative_sum(self.hashes * powers, include_initial=True)
        return arrays.mix64(
            (prefixes[starts + width] - prefixes[starts]) * inverse_powers[starts]
        )

    def covered(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a mask of the words in any of the given half-open index ranges."""
        size = len(self) + 1
        depth = np.cumsum(
            np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)
        )
        return depth[:-1] > 0

    def in_repeated_window(self, width: int) -> np.ndarray:
        """Return a mask of the words in any window that occurs more than once in the same text."""
        starts = self.window_starts(width)
        keys = self.window_hashes(starts, width) + self.owners[starts].view(np.uint64)
        duplicate_starts = starts[arrays.find_duplicate_indices(keys)]
        return self.covered(duplicate_starts, duplicate_starts + width)
