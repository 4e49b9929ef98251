"""Batch tokenization using a tokenizer file from the ``tokenizers`` library.

A byte-level tokenizer pre-tokenizes text with a regex before merging bytes, so a word has the same
token ids wherever it appears. Texts are therefore split at guaranteed regex boundaries, and each
distinct chunk is encoded once. This gives the same ids as encoding each full text, at a fraction
of the cost.
"""

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from meterlab.llm import arrays

# Fits about a million chunks and their ids. The most frequent chunks tend to be cached first.
MAX_CACHE_BYTES = 48 * 2**20

_CHUNKS_PER_CALL = 2_000


class TextEncoder:
    """A tokenizer that adds no special tokens and neither pads nor truncates."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._may_cut = _splits_at_word_ends(self._tokenizer)
        self._known_chunks = self._known_ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Texts must not be null."""
        content, text_offsets = arrays.from_binary(texts, np.uint8)
        is_boundary = np.zeros(len(content) + 1, bool)
        if self._may_cut:
            is_boundary[1:-1] = _word_ends(content)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = arrays.to_binary(content, boundaries).dictionary_encode()
        encoded_chunks = self._encode_distinct(chunks.dictionary).take(chunks.indices)
        ids, chunk_offsets = arrays.from_binary(encoded_chunks, np.uint32)
        return ids, chunk_offsets[np.searchsorted(boundaries, text_offsets)]

    def _encode_distinct(self, chunks: pa.Array) -> pa.Array:
        indices = np.full(len(chunks), -1)
        matches = pc.index_in(self._known_chunks, chunks)
        cached_ids = self._known_ids.filter(matches.is_valid())
        indices[matches.drop_null().to_numpy()] = np.arange(len(cached_ids))
        misses = chunks.filter(indices < 0)
        indices[indices < 0] = len(cached_ids) + np.arange(len(misses))

        batches = (
            misses.slice(i, _CHUNKS_PER_CALL)
            for i in range(0, len(misses), _CHUNKS_PER_CALL)
        )
        ids = pa.concat_arrays([cached_ids, *map(self._tokenize, batches)])
        self._remember(misses, ids.slice(len(cached_ids)))
        return ids.take(indices)

    def _remember(self, chunks: pa.Array, ids: pa.Array) -> None:
        cache_arrays = (self._known_chunks, self._known_ids, chunks, ids)
        if (
            len(chunks)
            and sum(array.nbytes for array in cache_arrays) <= MAX_CACHE_BYTES
        ):
            # Arrow's default pool would retain each old buffer, too small for a larger copy to reuse.
            pool = pa.system_memory_pool()
            self._known_chunks = pa.concat_arrays([self._known_chunks, chunks], pool)
            self._known_ids = pa.concat_arrays([self._known_ids, ids], pool)
            pool.release_unused()

    def _tokenize(self, chunks: pa.Array) -> pa.Array:
        words = chunks.cast(pa.large_string()).to_pylist()
        result = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(result.word_ids, np.arange(len(words) + 1))
        return arrays.to_binary(np.array(result.ids, np.uint32), offsets)


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> TextEncoder:
    """Return the per-process encoder, whose chunk cache is reused across tasks."""
    return TextEncoder(definition)


def _word_ends(content: np.ndarray) -> np.ndarray:
    """Return a mask of the adjacent byte pairs that the byte-level regex is guaranteed to split.

    It always splits between a visible character and a space or line feed, and between a letter and
    a digit or common punctuation. Only one- and two-byte characters are recognised.
    """
    before, after = content[:-1], content[1:]
    is_visible = (before > 0x20) & (before < 0x7F)
    is_visible[1:] |= (content[:-2] >= 0xC3) & (content[:-2] <= 0xDF)
    is_letter = (before | 0x20 >= ord("a")) & (before | 0x20 <= ord("z"))
    next_is_space = (after == ord(" ")) | (after == ord("\n"))
    next_is_digit_or_punct = (after >= ord("!")) & (after <= ord("@"))
    return (is_visible & next_is_space) | (is_letter & next_is_digit_or_punct)


def _splits_at_word_ends(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            token.rstrip
            or token.single_word
            or _word_ends(np.frombuffer(token.content.encode(), np.uint8)).any()
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )
