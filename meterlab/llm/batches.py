"""Helpers for running vectorized code in Spark tasks and shuffling arrays between tasks.

For jobs with one record per word, the records in a batch that belong to the same shard are packed
into a single row of binary columns, called a *block*. Spark partitions and shuffles the blocks.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterlab.llm import arrays
from meterlab.sources.scratch import distribute_package

Columns = Mapping[str, Any]

# Vectorized processing needs about 20 times the size of its input text in memory.
TEXT_BYTES_PER_BATCH = 2**20
TEXT_BYTES_PER_BLOCK_BATCH = 4 * 2**20
TEXT_BYTES_PER_SHARD = 6 * 2**20


def map_partitions(
    rows: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``compute`` to each partition's Arrow batches and cast the output to ``schema``."""
    build_batch = _make_batch_builder(rows, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from map(build_batch, compute(batches))
        # Python workers are reused and would otherwise retain this task's peak memory.
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(process_partition, schema)


def map_text_batches(
    rows: DataFrame,
    compute: Callable[[pa.RecordBatch], Columns],
    schema: str,
    max_bytes: int = TEXT_BYTES_PER_BATCH,
) -> DataFrame:
    """Apply ``compute`` to batches of whole rows with about ``max_bytes`` of ``text``."""
    return map_partitions(
        rows, lambda batches: map(compute, cut(batches, max_bytes)), schema
    )


def measure_texts(
    rows: DataFrame,
    compute_metrics: Callable[[pa.Array], Columns],
    schema: str,
    max_bytes: int = TEXT_BYTES_PER_BATCH,
) -> DataFrame:
    """Replace the ``text`` column with the columns that ``compute_metrics`` derives from it."""
    passthrough_schema = rows.drop("text").schema
    names = passthrough_schema.names

    def compute(batch: pa.RecordBatch) -> Columns:
        return {
            **{name: batch[name] for name in names},
            **compute_metrics(batch["text"]),
        }

    return map_text_batches(
        rows, compute, f"{passthrough_schema.toDDL()}, {schema}", max_bytes
    )


def cut(batches: Iterable[pa.RecordBatch], max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Split batches evenly into slices of at most ``max_bytes`` of ``text`` plus one row."""
    for batch in batches:
        offsets = arrays.lengths_to_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        )
        n_slices = offsets[-1] // max_bytes + 1
        slice_ids = offsets[:-1] * n_slices // (offsets[-1] + 1)
        for start, end in pairwise(arrays.run_offsets(slice_ids)):
            yield batch.slice(start, end - start)


def shard_count(texts: DataFrame) -> int:
    """Return a shard count high enough for each shard's per-word records to fit in task memory."""
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_cores = texts.sparkSession.sparkContext.defaultParallelism
    return max(n_cores, n_bytes // TEXT_BYTES_PER_SHARD + 1)


def to_blocks(shard_ids: np.ndarray, **fields: np.ndarray) -> dict[str, Any]:
    """Pack records into one row per shard, with a ``shard`` id and a binary column per field."""
    order = np.argsort(shard_ids, kind="stable")
    offsets = arrays.run_offsets(shard_ids[order])
    blocks = {
        name: arrays.to_binary(values[order], offsets)
        for name, values in fields.items()
    }
    return {"shard": shard_ids[order[offsets[:-1]]], **blocks}


def field(blocks: pa.Table, name: str, dtype: type[np.generic]) -> np.ndarray:
    """Unpack one field from all blocks into a single array."""
    return arrays.from_binary(blocks[name], dtype)[0]


def reduce_shards(
    blocks: DataFrame,
    n_shards: int,
    reduce: Callable[[pa.Table], Columns],
    schema: str,
    max_tasks: int | None = None,
) -> DataFrame:
    """Shuffle the blocks by ``shard`` and apply ``reduce`` to all blocks of each shard.

    Each task processes consecutive shards, one at a time. ``max_tasks`` defaults to the session's
    shuffle partition count or the square root of ``n_shards``, whichever is larger.
    """
    build_batch = _make_batch_builder(blocks, schema)
    n_partitions = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_tasks = min(n_shards, max_tasks or max(n_partitions, math.isqrt(n_shards)))
    task_id = F.expr(f"int(bigint(shard) * {n_tasks} DIV {n_shards})")
    partitioned = blocks.withColumn("task", task_id).repartitionById(n_tasks, "task")
    by_shard = partitioned.groupBy("task", "shard")
    return by_shard.applyInArrow(
        lambda shard: pa.table(build_batch(reduce(shard))), schema
    )


def _make_batch_builder(
    rows: DataFrame, schema: str
) -> Callable[[Columns], pa.RecordBatch]:
    """Return a function that tasks over ``rows`` use to build Arrow batches matching ``schema``."""
    spark = rows.sparkSession
    distribute_package(spark)
    use_large_types = (
        spark.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    )
    fields = to_arrow_schema(
        StructType.fromDDL(schema), prefers_large_types=use_large_types
    )
    return lambda columns: pa.record_batch(
        [columns[name] for name in fields.names], schema=fields
    )
