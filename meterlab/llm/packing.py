"""Pack tokenised documents into training sequences using bounded-space online best-fit.

See Csirik and Johnson, "Bounded Space On-Line Bin Packing: Best Is Better than First" (2001). Each
task tokenises and packs its documents in a streaming pass, so tokens are never shuffled and only
the open bins stay in memory. Each output row is one complete sequence.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import islice, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlab.llm import batches
from meterlab.llm.batches import Columns
from meterlab.llm.texts import select_ids_and_texts
from meterlab.llm.tokenization import TextEncoder, worker_encoder
from meterlab.runtime import estimate_size_bytes

ID_TYPE = np.dtype("<u4")
# Every task ends by flushing partially filled bins, so small partitions are coalesced.
MIN_BYTES_PER_TASK = 4 * 2**20

_MAX_TASKS = 2**31 - 1
_TEXT_BYTES_PER_BATCH = 2 * 2**20
_SEQUENCES_PER_BATCH = 1_000
_SEQUENCE_SCHEMA = (
    "n_tokens long, ids binary, "
    "pieces array<struct<doc_id: long, piece: int, start: long, length: long, offset: long>>"
)

# Apply to the action that triggers packing. By default Spark sends 10,000 texts per Arrow batch and
# keeps several off-heap copies of it, while packing needs only a small slice at a time.
SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(_TEXT_BYTES_PER_BATCH * 15 // 8)
}


class Piece(NamedTuple):
    """A document chunk of ``length`` token ids from offset ``start``; ``number`` is its index."""

    doc_id: int | None
    number: int
    start: int
    length: int
    ids: bytes


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    capacity: int = 1024,
    n_open: int = 4096,
) -> DataFrame:
    """Tokenise each row, append ``eos_id``, and pack into sequences of at most ``capacity`` tokens.

    Only documents over ``capacity`` are split: the remainder first, then full-length pieces.
    Returns ``sequence_id``, ``n_tokens``, the token ``ids`` as little-endian unsigned 32-bit
    integers, and the ordered ``pieces``: ``doc_id``, ``piece``, ``start`` in the document, ``length``
    and ``offset`` in the sequence. A null or empty text yields only the EOS token. Duplicate rows are
    each packed, and document ids pass through, including nulls. Which pieces share a sequence, and
    how length ties break, depend on input partitioning and order. Empty input returns no rows.
    """
    if min(capacity, n_open) < 1:
        raise ValueError("The capacity and the number of open bins must be at least 1.")
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )

    def pack_partition(record_batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pieces = _cut_into_pieces(
            record_batches, worker_encoder(tokenizer_broadcast.value), eos_id, capacity
        )
        sequences = pack_best_fit(sort_longest_first(pieces, n_open), capacity, n_open)
        while batch := list(islice(sequences, _SEQUENCES_PER_BATCH)):
            yield {
                "n_tokens": [
                    sum(piece.length for piece in sequence) for sequence in batch
                ],
                "ids": [
                    b"".join(piece.ids for piece in sequence) for sequence in batch
                ],
                "pieces": [list(_placements(sequence)) for sequence in batch],
            }

    n_tasks = min(estimate_size_bytes(docs) // MIN_BYTES_PER_TASK + 1, _MAX_TASKS)
    packed = batches.map_partitions(
        select_ids_and_texts(docs).coalesce(n_tasks), pack_partition, _SEQUENCE_SCHEMA
    )
    return packed.select(F.monotonically_increasing_id().alias("sequence_id"), "*")


def unpack(sequences: DataFrame) -> DataFrame:
    """Explode the output of :func:`pack_documents` into one row per piece, with its token ``ids``."""
    pieces = sequences.select("sequence_id", "ids", F.inline("pieces"))
    start, length = (
        (F.col(name) * ID_TYPE.itemsize).cast("int") for name in ("offset", "length")
    )
    return pieces.withColumn("ids", F.substring("ids", start + 1, length))


def pack_best_fit(
    pieces: Iterable[Piece], capacity: int, n_open: int
) -> Iterator[list[Piece]]:
    """Place each piece in the best-fitting open bin, and yield bins as they close.

    If no bin fits, open a new one, first closing the fullest if ``n_open`` are already open.
    """
    bins = _OpenBins()
    for piece in pieces:
        if piece.length == capacity:
            yield [piece]
            continue
        if bins.has_room(piece.length):
            free_space, bin_pieces = bins.take_fullest(piece.length)
        else:
            if len(bins) == n_open:
                yield bins.take_fullest()[1]
            free_space, bin_pieces = capacity, []
        bin_pieces.append(piece)
        if free_space == piece.length:
            yield bin_pieces
        else:
            bins.put(free_space - piece.length, bin_pieces)
    while bins:
        yield bins.take_fullest()[1]


def sort_longest_first(pieces: Iterable[Piece], buffer_size: int) -> Iterator[Piece]:
    """Sort each batch of ``buffer_size`` pieces by descending length, so short ones fill the gaps."""
    pieces = iter(pieces)
    while buffer := list(islice(pieces, buffer_size)):
        yield from sorted(buffer, key=lambda piece: -piece.length)


class _OpenBins:
    """Open bins indexed by free space. Bit ``n`` of the bitset is set if any bin has ``n`` free."""

    def __init__(self) -> None:
        self._by_room: dict[int, list[list[Piece]]] = defaultdict(list)
        self._bitset = 0
        self._count = 0

    def __len__(self) -> int:
        return self._count

    def has_room(self, min_space: int) -> bool:
        return self._bitset >> min_space != 0

    def put(self, free_space: int, bin_pieces: list[Piece]) -> None:
        self._by_room[free_space].append(bin_pieces)
        self._bitset |= 1 << free_space
        self._count += 1

    def take_fullest(self, min_space: int = 0) -> tuple[int, list[Piece]]:
        """Pop the fullest bin with at least ``min_space`` free; return its free space and pieces."""
        candidate_bits = self._bitset >> min_space
        free_space = min_space + (candidate_bits & -candidate_bits).bit_length() - 1
        bin_pieces = self._by_room[free_space].pop()
        if not self._by_room[free_space]:
            self._bitset ^= 1 << free_space
        self._count -= 1
        return free_space, bin_pieces


def _cut_into_pieces(
    record_batches: Iterator[pa.RecordBatch],
    encoder: TextEncoder,
    eos_id: int,
    capacity: int,
) -> Iterator[Piece]:
    for batch in batches.cut(record_batches, _TEXT_BYTES_PER_BATCH):
        batch_token_ids, offsets = encoder.encode(batch["text"])
        for doc_id, (doc_start, doc_end) in zip(
            batch["doc_id"].to_pylist(), pairwise(offsets.tolist())
        ):
            token_ids = np.append(batch_token_ids[doc_start:doc_end], eos_id).astype(
                ID_TYPE
            )
            boundaries = [
                0,
                *range(
                    len(token_ids) % capacity or capacity, len(token_ids) + 1, capacity
                ),
            ]
            for piece_index, (start, end) in enumerate(pairwise(boundaries)):
                yield Piece(
                    doc_id,
                    piece_index,
                    start,
                    end - start,
                    token_ids[start:end].tobytes(),
                )


def _placements(sequence: list[Piece]) -> Iterator[tuple[int | None, ...]]:
    offset = 0
    for piece in sequence:
        yield piece.doc_id, piece.number, piece.start, piece.length, offset
        offset += piece.length
