"""Weighted data mixing: sample each source to its target word count.

A source whose target exceeds its size is repeated for as many full epochs as fit. The remainder is
sampled by ordering documents by a hash of their id and selecting them until the budget is reached,
truncating the last one at the exact word. A source with n documents is split into about sqrt(n) key
ranges. Cumulative word counts are computed within each range and then across the range totals, so
no window partition exceeds roughly sqrt(n) rows. All processing runs in the JVM.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlab.llm.texts import doc_id, first_words, text_or_empty, word_count
from meterlab.operators.joins import skew_aware_lookup, lookup
from meterlab.sources.scratch import store

WeightFunction = Callable[[DataFrame], DataFrame]

# ``monotonically_increasing_id`` puts the row number in these low bits and the partition id above.
_ROW_NUMBER_BITS = 33
_KEY_BITS = 32


def fixed_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Assign the given weights by source name, using ``default`` for unlisted sources."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        cases = [
            F.when(F.col("source").eqNullSafe(name), value)
            for name, value in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(float(default))))

    return assign_weights


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        sort_order = F.col("source").asc_nulls_last()
        ordered = sources.repartitionByRange(sort_order).sortWithinPartitions(
            sort_order
        )
        indexed = store(ordered.withColumn("place", F.monotonically_increasing_id()))
        indexed = indexed.withColumn("part", F.shiftright("place", _ROW_NUMBER_BITS))
        partitions = indexed.groupBy("part").count()
        partitions = partitions.select(
            "part", _exclusive_cumsum("count", [], ["part"]).alias("first_rank")
        )
        rank = F.col("first_rank") + F.col("place") % 2**_ROW_NUMBER_BITS
        weight = F.get(
            F.lit([float(value) for value in weights]),
            (rank % len(weights)).cast("int"),
        )
        return indexed.join(partitions, "part").select(
            *sources.columns, weight.alias("weight")
        )

    return assign_weights


@dataclass(frozen=True)
class MixConfig:
    """Mixing configuration. ``weigh`` adds a ``weight`` to rows of ``source`` and ``source_size``.

    The budget is ``budget_share`` of the total word count, split across sources by weight. Each
    target is capped at ``max_epochs`` times the source's size, and the excess is redistributed by
    weight. If all sources are capped, the mix falls short of the budget. Zero weight excludes a source.
    """

    weigh: WeightFunction
    budget_share: float = 1.0
    max_epochs: int = 3
    seed: int = 0


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute how many words to sample from each row, without shuffling any text.

    Returns ``doc_id``, ``source``, ``size`` in words, ``source_size``, the source's ``target`` and
    ``taken``, which includes repeats. Per source, ``taken`` sums to the rounded target. A null or
    empty text has size 0, long texts are not truncated, and null is treated as its own source. Rows
    with null or duplicate ids all count; ties on id and size are broken arbitrarily. The result is
    independent of partitioning, and empty input returns no rows.
    """
    allocations = _allocate_words(store(docs.select(*_size_columns())), config)
    return allocations.select(
        "doc_id", "source", "size", "source_size", "target", "taken"
    )


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Build the mixed corpus, with one row per input row and epoch sampled by :func:`plan_mix`.

    Returns the original ``row`` as a struct, the zero-based ``epoch`` and the sampled ``text``,
    which is truncated in at most one row per source. Rows without words are never sampled.
    """
    allocations = _allocate_words(
        docs.select(*_size_columns(), F.struct("*").alias("row")), config
    )
    epochs = F.sequence(F.lit(0), F.expr("(taken - 1) DIV size").cast("int"))
    exploded = allocations.filter(F.col("taken") > 0).withColumn(
        "epoch", F.explode(epochs)
    )
    n_words = F.col("taken") - F.col("epoch") * F.col("size")
    text = F.col("row.text")
    sampled_text = F.when(
        n_words < F.col("size"), first_words(text, n_words)
    ).otherwise(text)
    return exploded.select("row", "epoch", sampled_text.alias("text"))


def _size_columns() -> list[Column]:
    return [
        doc_id().alias("doc_id"),
        F.col("source").cast("string").alias("source"),
        word_count(text_or_empty()).alias("size"),
    ]


def _allocate_words(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    with_ranges = _with_key_ranges(doc_sizes, config.seed)
    range_keys = ["source_key", "key_range"]
    ranges = store(
        with_ranges.groupBy("source", *range_keys).agg(
            F.sum("size").alias("range_size")
        )
    )
    sources = ranges.groupBy("source", "source_key").agg(
        F.sum("range_size").alias("source_size")
    )
    targets = _with_targets(store(config.weigh(sources)), config)

    range_start = _exclusive_cumsum("range_size", ["source_key"], ["key_range"]).alias(
        "range_start"
    )
    range_offsets = ranges.select(*range_keys, range_start)
    range_offsets = store(
        range_offsets.join(
            targets.select("source_key", "source_size", "target"), "source_key"
        )
    )

    size = F.col("size")
    budget = F.round("target").cast("long")
    epoch_size = F.greatest("source_size", F.lit(1))
    word_offset = F.col("range_start") + _exclusive_cumsum(
        "size", range_keys, ["key", "doc_id", "size"]
    )
    partial_epoch_words = F.least(
        F.greatest(budget % epoch_size - word_offset, F.lit(0)), size
    )
    allocated_words = (
        F.call_function("div", budget, epoch_size) * size + partial_epoch_words
    )
    return lookup(with_ranges, range_offsets, range_keys, "left").withColumn(
        "taken", allocated_words
    )


def _with_key_ranges(doc_sizes: DataFrame, seed: int) -> DataFrame:
    """Add ``source_key``, a pseudorandom sort ``key`` and its ``key_range`` within the source."""
    sort_key = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", "size"), 64 - _KEY_BITS
    )
    keyed = doc_sizes.withColumns({"source_key": F.xxhash64("source"), "key": sort_key})
    range_counts = store(
        keyed.groupBy("source_key").agg(F.ceil(F.sqrt(F.count("*"))).alias("n_ranges"))
    )
    joined = skew_aware_lookup(keyed, range_counts, ["source_key"], "left", ["key"])
    return joined.withColumn(
        "key_range", F.shiftright(F.col("key") * F.col("n_ranges"), _KEY_BITS)
    )


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add ``target`` by water-filling: raise words per unit weight until no new source is capped."""
    weight = F.greatest("weight", F.lit(0.0))
    max_words = F.col("source_size") * config.max_epochs
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= max_words
        capped_words = F.sum(F.when(is_capped, max_words).otherwise(0))
        remaining = F.sum("source_size") * float(config.budget_share) - capped_words
        next_words_per_weight = sources.agg(
            F.try_divide(remaining, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target", F.least(weight * words_per_weight, max_words.cast("double"))
            )
        words_per_weight = next_words_per_weight


def _exclusive_cumsum(
    value_col: str, partition_cols: Sequence[str], order_cols: Sequence[str]
) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(value_col).over(window) - F.col(value_col)
