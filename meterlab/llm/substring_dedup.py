"""Substring deduplication: remove passages that occurred earlier in the corpus.

Each window of consecutive words gets two Rabin-Karp hashes: one selects its shuffle shard, and the
other is its fingerprint within that shard. Shards have a fixed size, so the collision probability
per window stays near 1e-13 regardless of corpus size. Every occurrence of a window after the first
is a duplicate, and overlapping or adjacent duplicates are merged into one span.

Duplicates are marked within each batch before the shuffle and, for a large corpus, again in each
relay. This limits skew: even a passage found in every document reaches its shard only once per
batch or relay.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlab.llm import arrays, batches
from meterlab.llm.batches import Columns
from meterlab.llm.exchange import Exchange, Records
from meterlab.llm.texts import select_ids_and_texts, text_or_empty, with_edits
from meterlab.llm.words import SECOND_BASE, Words
from meterlab.sources.scratch import store

# Sentinel fingerprint for a window that is already known to be a duplicate.
_DUPLICATE_MARKER = 0
_POSITION_DTYPES = {"doc_ids": np.int64, "variants": np.uint32, "starts": np.int32}
_WINDOW_DTYPES = {**_POSITION_DTYPES, "fingerprints": np.uint64}


def remove_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove the spans reported by :func:`find_repeated_spans` from each text.

    Returns one row per input row: ``doc_id``, the remaining ``text``, ``n_words`` before removal
    and ``n_removed``. Words are removed with their trailing whitespace; all other whitespace is
    preserved. Null text becomes empty. Rows that share an id each lose only their own spans.
    """
    texts = select_ids_and_texts(docs, _variant(docs))
    with_spans = with_edits(
        texts, store(_find_spans(texts, window)), ["doc_id", "variant"]
    )
    schema = "doc_id long, text string, n_words long, n_removed long"
    return batches.map_text_batches(with_spans, _remove_spans, schema)


def find_repeated_spans(docs: DataFrame, window: int = 50) -> DataFrame:
    """Return ``doc_id``, ``spans`` and ``variant`` for each text that repeats an earlier window.

    A span is a half-open range of word indices, from ``start`` to ``end``. Windows are ordered by
    id, then by position, so identical rows with the same id do not count as duplicates of each
    other. ``variant`` is the text's CRC-32 if any ids are duplicated, and 0 otherwise.

    Texts shorter than ``window`` words have no windows, and rows with a null id are ignored. Long
    texts are not truncated. Empty input returns no rows. Pass a stored table so that retried tasks
    read the same batches.
    """
    return _find_spans(select_ids_and_texts(docs, _variant(docs)), window)


def _variant(docs: DataFrame) -> Column:
    """Distinguish texts that share an id by CRC-32. If ids are unique, use 0 to compress well."""
    ids_unique = docs.groupBy("doc_id").count().filter(F.col("count") > 1).isEmpty()
    return (F.lit(0).cast("long") if ids_unique else F.crc32(text_or_empty())).alias(
        "variant"
    )


def _find_spans(texts: DataFrame, window: int) -> DataFrame:
    if window < 1:
        raise ValueError("A window needs at least one word.")
    texts = texts.filter(F.col("doc_id").isNotNull())
    n_shards = batches.shard_count(texts)
    by_hash = Exchange(
        n_shards, _WINDOW_DTYPES, compressed=_POSITION_DTYPES, combine=_mark_and_reshard
    )
    by_document = Exchange(n_shards, _POSITION_DTYPES, compressed=_POSITION_DTYPES)

    hash_batch = partial(_hash_windows, window=window, by_hash=by_hash)
    windows = batches.map_text_batches(
        texts, hash_batch, by_hash.schema, batches.TEXT_BYTES_PER_BLOCK_BATCH
    )
    find_repeats = partial(_find_repeats, by_document=by_document)
    repeats = by_hash.reduce(windows, find_repeats, by_document.schema)
    schema = "doc_id long, spans array<struct<start: int, end: int>>, variant long"
    return by_document.reduce(repeats, partial(_merge_windows, window=window), schema)


def _hash_windows(batch: pa.RecordBatch, window: int, by_hash: Exchange) -> Columns:
    words = Words(batch["text"])
    starts = words.window_starts(window)
    row_indices = words.owners[starts]
    shard_hashes = words.window_hashes(starts, window, SECOND_BASE)
    windows = {
        "shard": arrays.hash_to_shard(shard_hashes, by_hash.n_shards),
        "doc_ids": batch["doc_id"].to_numpy()[row_indices],
        "variants": batch["variant"].to_numpy().astype(np.uint32)[row_indices],
        "starts": (starts - words.offsets[row_indices]).astype(np.int32),
        "fingerprints": np.maximum(
            words.window_hashes(starts, window), _DUPLICATE_MARKER + 1
        ),
    }
    return by_hash.send(windows)


def _mark_duplicates(windows: Records) -> Records:
    """Keep one window per position and set previously seen fingerprints to ``_DUPLICATE_MARKER``."""
    dup_indices = arrays.find_duplicate_indices(windows["fingerprints"])
    doc_ids, variants, starts, fingerprints = (
        windows[name][dup_indices] for name in _WINDOW_DTYPES
    )
    offsets = arrays.run_offsets(fingerprints)

    def is_group_min(values: np.ndarray) -> np.ndarray:
        return values == np.repeat(
            np.minimum.reduceat(values, offsets[:-1]), np.diff(offsets)
        )

    is_earliest = is_group_min(
        np.where(is_group_min(doc_ids), starts, np.iinfo(np.int32).max)
    )
    marked = {**windows, "fingerprints": windows["fingerprints"].copy()}
    marked["fingerprints"][dup_indices[~is_earliest]] = _DUPLICATE_MARKER

    text_keys = arrays.mix64(arrays.mix64(doc_ids) + variants)
    position_keys, order = arrays.sort_hashes(
        arrays.mix64(text_keys + starts.view(np.uint32))
    )
    redundant_indices = dup_indices[order[1:][position_keys[1:] == position_keys[:-1]]]
    return {
        name: np.delete(values, redundant_indices) for name, values in marked.items()
    }


def _mark_and_reshard(windows: Records, n_shards: int) -> Records:
    """Mark duplicates and reshard them by document, as they no longer need colocating by hash."""
    windows = _mark_duplicates(windows)
    is_duplicate = windows["fingerprints"] == _DUPLICATE_MARKER
    shards = windows["shard"].copy()
    shards[is_duplicate] = _document_shards(windows["doc_ids"][is_duplicate], n_shards)
    return {**windows, "shard": shards}


def _find_repeats(windows: Records, by_document: Exchange) -> Columns:
    """Return the positions of a shard's duplicate windows, in blocks sharded by document."""
    windows = _mark_duplicates(windows)
    is_duplicate = windows["fingerprints"] == _DUPLICATE_MARKER
    positions = {name: windows[name][is_duplicate] for name in _POSITION_DTYPES}
    shards = _document_shards(positions["doc_ids"], by_document.n_shards)
    return by_document.send({**positions, "shard": shards})


def _document_shards(doc_ids: np.ndarray, n_shards: int) -> np.ndarray:
    return arrays.hash_to_shard(arrays.mix64(doc_ids), n_shards)


def _merge_windows(repeats: Records, window: int) -> Columns:
    order = np.lexsort([repeats[name] for name in reversed(_POSITION_DTYPES)])
    doc_ids, variants, starts = (repeats[name][order] for name in _POSITION_DTYPES)
    is_new_text = np.r_[
        True, (doc_ids[1:] != doc_ids[:-1]) | (variants[1:] != variants[:-1])
    ]
    is_start = is_new_text | (np.diff(starts, prepend=starts[0]) > window)
    is_end = np.roll(is_start, -1)
    spans = pa.StructArray.from_arrays(
        [starts[is_start], starts[is_end] + window], ["start", "end"]
    )
    offsets = np.append(np.flatnonzero(is_new_text[is_start]), len(spans))
    return {
        "doc_id": doc_ids[is_new_text],
        "spans": pa.LargeListArray.from_arrays(offsets, spans),
        "variant": variants[is_new_text],
    }


def _remove_spans(batch: pa.RecordBatch) -> Columns:
    words = Words(batch["text"])
    spans = batch["spans"].flatten()
    span_rows = np.repeat(
        np.arange(len(batch)), batch["spans"].value_lengths().fill_null(0)
    )
    starts, ends = (
        words.offsets[span_rows]
        + np.minimum(spans.field(name).to_numpy(), words.counts[span_rows])
        for name in ("start", "end")
    )
    is_removed = words.covered(starts, ends)

    next_starts = np.append(words.starts, len(words.content))[1:]
    byte_ends = np.minimum(next_starts, words.text_offsets[words.owners + 1])
    keep_mask = np.ones(len(words.content), bool)
    keep_mask[
        arrays.concat_ranges(
            words.starts[is_removed], (byte_ends - words.starts)[is_removed]
        )
    ] = False
    keep_mask[words.text_offsets[1:] - 1] = False
    lengths = np.diff(words.text_offsets) - arrays.count_per_segment(
        ~keep_mask, words.text_offsets
    )
    return {
        "doc_id": batch["doc_id"],
        "text": arrays.to_binary(
            words.content[keep_mask], arrays.lengths_to_offsets(lengths)
        ),
        "n_words": words.counts,
        "n_removed": arrays.count_per_segment(is_removed, words.offsets),
    }
