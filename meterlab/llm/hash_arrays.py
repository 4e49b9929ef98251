"""A read-only map from 64-bit hashes to rows of counts, stored as memory-mapped sorted arrays.

Hashes are range-partitioned into shards. Adjacent sorted hashes share a prefix, so each shard
encodes the prefixes as a bucket index and stores only the sorted low 32 bits within each bucket.
The false positive rate is about two per billion lookups. Rows of counts are highly repetitive, so
they are dictionary-encoded. An entry takes 6 to 7 bytes.

Shards are small enough for a task to build in memory, and their number grows with the corpus.
Each file therefore holds consecutive shards that are searched together, so neither the number of
open memory maps nor the number of lookup steps grows with the model.
"""

import math
import mmap
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlab.llm import arrays
from meterlab.llm.batches import Columns, map_partitions
from meterlab.runtime import default_settings
from meterlab.sources import storage
from meterlab.sources.scratch import SHUFFLE_CLEANUP_SETTINGS

SHARD_SCHEMA = "content binary"
MAX_FILES = 64

_HASHES_PER_BUCKET = 8
_HEADER_WORDS = 3
_MMAP_CACHE_SIZE = 8
_FILE_SCHEME = "file:"


def encode_shard(hashes: np.ndarray, counts: np.ndarray, n_shards: int) -> bytes:
    """Serialize the distinct hashes of one of ``n_shards`` ranges, each with a row of counts.

    The layout is a header (shard ID, entry count, distinct row count), the bucket offsets, the
    entries' low bits, their row indices, and the distinct rows, starting with an all-zero row.
    The shard is padded so that, with its trailing newline, its size is a multiple of the row size.
    """
    n_buckets = _bucket_count(len(hashes))
    buckets = _buckets(hashes, n_shards, n_buckets)
    low_bits = hashes.astype(np.uint32)
    order = np.argsort(buckets << 32 | low_bits, kind="stable")
    binary_rows = arrays.to_binary(
        counts.astype(np.int64, copy=False), np.arange(len(hashes) + 1)
    )
    encoded = binary_rows.dictionary_encode()
    rows = arrays.from_binary(encoded.dictionary, np.int64)[0].reshape(
        -1, counts.shape[1]
    )
    rows = np.insert(rows, 0, 0, axis=0)
    sections = (
        np.array(
            [*arrays.hash_to_shard(hashes[:1], n_shards), len(hashes), len(rows)],
            np.uint32,
        ),
        arrays.lengths_to_offsets(np.bincount(buckets, minlength=n_buckets)).astype(
            np.uint32
        ),
        low_bits[order],
        (encoded.indices.to_numpy()[order] + 1).astype(np.min_scalar_type(len(rows))),
    )
    index = b"".join(sections)
    row_bytes = rows[0].nbytes
    return b"".join([index, bytes(-len(index) % row_bytes), rows, bytes(row_bytes - 1)])


class _ShardIndex(NamedTuple):
    """Per-shard metadata: file index (-1 for an empty shard), sizes and array offsets."""

    file: np.ndarray
    n_entries: np.ndarray
    n_rows: np.ndarray
    row_number_bits: np.ndarray
    offsets_word: np.ndarray
    low_bits_word: np.ndarray
    first_row: np.ndarray


class MappedShards:
    """Memory-mapped shard files. Workers on the same machine share the mapped pages."""

    def __init__(self, paths: Iterable[Path], n_shards: int, width: int):
        self.n_shards, self.width = n_shards, width
        self.files = [_mmap_uint32(path) for path in paths if path.stat().st_size]
        entries = np.full((len(_ShardIndex._fields), n_shards), -1)
        for file_id, words in enumerate(self.files):
            for shard, *entry in self._read_headers(words):
                entries[:, shard] = file_id, *entry
        self._directory = _ShardIndex(*entries)

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """Return the counts for each sorted hash (zeros if missing), plus a trailing zero row."""
        counts = np.zeros((len(hashes) + 1, self.width), np.int64)
        shards = arrays.hash_to_shard(hashes, self.n_shards).astype(np.int64)
        file_ids = self._directory.file.take(shards)
        for start, end in pairwise(arrays.run_offsets(file_ids)):
            if file_ids[start] >= 0:
                words = self.files[file_ids[start]]
                row_ids = self._find(words, shards[start:end], hashes[start:end])
                counts[start:end] = self._as_rows(words).take(row_ids, axis=0)
        return counts

    def histogram(self, shard: int) -> Columns:
        """Return a shard's distinct rows (``counts``) and their frequencies (``n_entries``)."""
        index = _ShardIndex(*(field[shard] for field in self._directory))
        if index.file < 0:
            return {"counts": [], "n_entries": []}
        words = self.files[index.file]
        ids = words[index.low_bits_word + index.n_entries :].view(
            f"uint{index.row_number_bits}"
        )
        rows = self._as_rows(words)[index.first_row : index.first_row + index.n_rows]
        return {
            "counts": rows.tolist(),
            "n_entries": np.bincount(ids[: index.n_entries]),
        }

    def _read_headers(self, words: np.ndarray) -> Iterator[tuple[int, ...]]:
        start, row_words = 0, 2 * self.width
        while start < len(words):
            offsets_word = start + _HEADER_WORDS
            shard, n_entries, n_rows = words[start:offsets_word].tolist()
            n_bits = 8 * np.min_scalar_type(n_rows).itemsize
            low_bits_word = offsets_word + _bucket_count(n_entries) + 1
            index_end = low_bits_word + n_entries + math.ceil(n_entries * n_bits / 32)
            first_row = math.ceil(index_end / row_words)
            yield shard, n_entries, n_rows, n_bits, offsets_word, low_bits_word, first_row
            start = (first_row + n_rows + 1) * row_words

    def _find(
        self, words: np.ndarray, shards: np.ndarray, hashes: np.ndarray
    ) -> np.ndarray:
        """Binary search each hash's bucket for its row index in the file. Misses get a zero row."""
        index = self._directory
        n_entries = index.n_entries.take(shards)
        starts = index.low_bits_word.take(shards)
        buckets = _buckets(hashes, self.n_shards, _bucket_count(n_entries))
        buckets += index.offsets_word.take(shards)
        left = starts + words.take(buckets)
        right = starts + words.take(buckets + 1) - 1
        targets = hashes.astype(np.uint32)
        is_nonempty = left <= right
        for power in reversed(range(int((right - left).max()).bit_length())):
            probes = np.minimum(left + 2**power, right)
            left += (probes - left) * (words.take(probes) <= targets)
        is_found = is_nonempty & (words.take(left) == targets)

        n_bits = index.row_number_bits.take(shards)
        bit = (left - starts) * n_bits
        row_ids = (words.take(starts + n_entries + (bit >> 5)) >> (bit & 31)) & (
            (1 << n_bits) - 1
        )
        return index.first_row.take(shards) + row_ids * is_found

    def _as_rows(self, words: np.ndarray) -> np.ndarray:
        return words.view(np.int64).reshape(-1, self.width)


@dataclass(frozen=True)
class HashArrays:
    """A handle to a stored map: its location, shard count and number of counts per row."""

    folder: str
    n_shards: int
    width: int

    @classmethod
    def write(cls, shards: DataFrame, folder: str, n_shards: int, width: int) -> Self:
        """Write ``SHARD_SCHEMA`` rows to a new folder, whose basename must be unique across maps.

        Each partition becomes a file and should hold consecutive shards. Spark's text writer
        writes bytes unchanged and commits only one file per task, even if the task is retried.
        """
        spark = shards.sparkSession
        contents = shards.select(F.col("content").cast("string"))
        with default_settings(spark, SHUFFLE_CLEANUP_SETTINGS):
            contents.write.text(folder, compression="none", lineSep="\n")
        return cls(storage.qualify_path(spark, folder), n_shards, width).distribute(
            spark
        )

    def distribute(self, spark: SparkSession) -> Self:
        """Distribute the files to every executor, unless they are on a mounted filesystem."""
        if not self.folder.startswith(_FILE_SCHEME):
            spark.sparkContext.addFile(self.folder, recursive=True)
        return self

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """Return the counts for each of the sorted hashes, plus a trailing zero row.

        Call this from within a task. Missing hashes also get a row of zeros.
        """
        return _get_mapped_shards(self).lookup(hashes)

    def histogram(self, spark: SparkSession) -> DataFrame:
        """Return each shard's distinct rows (``counts``) and their frequencies (``n_entries``)."""

        def compute_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            shard_ids = (
                shard_id for batch in batches for shard_id in batch["id"].to_pylist()
            )
            return map(_get_mapped_shards(self).histogram, shard_ids)

        schema = "counts array<long>, n_entries long"
        return map_partitions(spark.range(self.n_shards), compute_histograms, schema)


@lru_cache(maxsize=_MMAP_CACHE_SIZE)
def _get_mapped_shards(table: HashArrays) -> MappedShards:
    """Memory-map the shards. Cached across tasks, as a new mapping faults on each page it reads."""
    if table.folder.startswith(_FILE_SCHEME):
        root = Path(table.folder.removeprefix(_FILE_SCHEME))
    else:
        root = Path(SparkFiles.get(os.path.basename(table.folder)))
    if not root.is_dir():
        raise FileNotFoundError(f"{table.folder} cannot be reached from this executor.")
    return MappedShards(root.glob("part-*"), table.n_shards, table.width)


def _mmap_uint32(path: Path) -> np.ndarray:
    with path.open("rb") as file:
        return np.frombuffer(
            mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ), np.uint32
        )


def _bucket_count(n_entries: int | np.ndarray) -> int | np.ndarray:
    return n_entries // _HASHES_PER_BUCKET + 1


def _buckets(
    hashes: np.ndarray, n_shards: int, n_buckets: int | np.ndarray
) -> np.ndarray:
    position_in_shard = (hashes >> 32).astype(np.uint32) * np.uint32(n_shards)
    return position_in_shard.astype(np.int64) * n_buckets >> 32
