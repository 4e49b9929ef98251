"""Shuffle small per-word records from a corpus to the shards that reduce them.

Records in a batch with the same destination are packed into one block, which Spark shuffles. Shards
have a fixed size, so a large corpus has more shards than a batch has records, and a direct shuffle
would degrade to one record per block. Above ``MAX_FAN_OUT`` shards, the shuffle therefore runs in
two stages. Each block targets a *span* of consecutive shards and is sent to one of that span's
*relays*, which collects about one shard's worth of records and repartitions them. The fan-out of
each stage is limited to about the square root of the shard count.
"""

import math
from collections.abc import Callable, Collection, Iterable, Mapping

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlab.llm import batches
from meterlab.llm.batches import Columns

Records = dict[str, np.ndarray]
Combine = Callable[[Records, int], Records]

# Above roughly this many shards, the overhead of small blocks exceeds the cost of a second shuffle.
MAX_FAN_OUT = 8192

_POSITION_IN_SPAN = "place_in_span"


class Exchange:
    """Shuffle records with the given ``fields``, optionally ``compressed``, to ``n_shards`` shards.

    ``combine`` runs on the map side and in each relay, and receives the records and the number of
    target shards. It may pre-aggregate or filter records, or reassign ``shard`` within that range.
    """

    def __init__(
        self,
        n_shards: int,
        fields: Mapping[str, DTypeLike],
        compressed: Collection[str] = (),
        combine: Combine = lambda records, n_shards: records,
    ):
        self.n_shards = n_shards
        self._fields = fields
        self._compressed = compressed
        self._combine = combine
        self._span = math.isqrt(n_shards) if n_shards > MAX_FAN_OUT else 1
        self._sent_fields = (
            {**fields, _POSITION_IN_SPAN: np.uint16} if self._span > 1 else fields
        )
        self.schema = _block_schema(self._sent_fields)

    def send(self, records: Records) -> Columns:
        """Combine records and pack them by ``shard`` into rows of ``schema``. Runs inside a task."""
        records = self._combine(records, self.n_shards)
        if self._span > 1:
            offsets = records["shard"] % self._span
            records = {
                **records,
                "shard": records["shard"] - offsets,
                _POSITION_IN_SPAN: offsets,
            }
        return self._pack(records, self._sent_fields)

    def reduce(
        self,
        blocks: DataFrame,
        reduce: Callable[[Records], Columns],
        schema: str,
        max_tasks: int | None = None,
    ) -> DataFrame:
        """Apply ``reduce`` to all records sent to each shard. Record order is not guaranteed."""
        if self._span > 1:
            # Choose the relay by partition id so that routing is deterministic across task retries.
            relay_id = F.col("shard") + F.spark_partition_id() % self._span
            n_relays = self.n_shards + self._span
            relay_schema = _block_schema(self._fields)
            relay_blocks = blocks.withColumn("shard", relay_id)
            blocks = batches.reduce_shards(
                relay_blocks, n_relays, self._relay, relay_schema
            )

        def reduce_blocks(shard: pa.Table) -> Columns:
            return reduce(self._unpack(shard, self._fields))

        return batches.reduce_shards(
            blocks, self.n_shards, reduce_blocks, schema, max_tasks
        )

    def _relay(self, blocks: pa.Table) -> Columns:
        first_shard = blocks["shard"][0].as_py() // self._span * self._span
        records = self._unpack(blocks, self._sent_fields)
        records["shard"] = records.pop(_POSITION_IN_SPAN)
        records = self._combine(records, min(self._span, self.n_shards - first_shard))
        packed = self._pack(records, self._fields)
        return {**packed, "shard": packed["shard"].astype(np.int32) + first_shard}

    def _pack(self, records: Records, fields: Mapping[str, DTypeLike]) -> Columns:
        typed = {
            name: np.asarray(records[name], np.dtype(fields[name]).base)
            for name in fields
        }
        blocks = batches.to_blocks(records["shard"], **typed)
        return blocks | {
            name: list(map(_compress, blocks[name])) for name in self._compressed
        }

    def _unpack(self, blocks: pa.Table, fields: Mapping[str, DTypeLike]) -> Records:
        buffers = {name: batches.field(blocks, name, np.uint8) for name in fields}
        buffers |= {name: _decompress(buffers[name]) for name in self._compressed}
        return {
            name: np.frombuffer(buffers[name], dtype) for name, dtype in fields.items()
        }


def _block_schema(fields: Iterable[str]) -> str:
    return ", ".join(["shard int", *(f"{name} binary" for name in fields)])


def _compress(block: pa.Scalar) -> bytes:
    return pa.compress(block.as_buffer(), "zstd", asbytes=True)


def _decompress(frames: np.ndarray) -> bytes:
    return pa.CompressedInputStream(pa.BufferReader(frames), "zstd").read()
