"""Skew-aware joins that keep partitions balanced when a join key is hot."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlab.functions.calendar import time_slot
from meterlab.runtime import estimate_size_bytes, materialize
from meterlab.schema import DAY, DISTRICT, METER, READING_KEY, TS

MAX_BROADCAST_ROWS_SETTING = "spark.meterlab.maxBroadcastRows"
DEFAULT_MAX_BROADCAST_ROWS = 1_000_000
ROWS_PER_SALT_SETTING = "spark.meterlab.rowsPerSalt"
DEFAULT_ROWS_PER_SALT = 100_000
MAX_HOT_KEYS = 100_000
NUM_SALTS = 32
# Bloom filter size in 64-bit words. The false positive rate stays low up to a few million keys.
BLOOM_FILTER_WORDS = 2**20
TIME_BUCKET_MINUTES = 10

# A full filter takes 9 MB when broadcast in pages; one row per word would take several times that.
_WORDS_PER_PAGE = 64

# A fact table no larger than this many bytes times the rows per salt is too small for a hot key.
_STORED_BYTES_PER_ROW = 8


def is_broadcastable(table: DataFrame) -> bool:
    """Check the row count against the broadcast limit, assuming narrow, fixed-width rows."""
    conf = table.sparkSession.conf
    limit = int(conf.get(MAX_BROADCAST_ROWS_SETTING, str(DEFAULT_MAX_BROADCAST_ROWS)))
    return table.count() <= limit


def lookup(
    facts: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: str | None = None,
) -> DataFrame:
    """Join ``facts`` to a materialized ``table`` of narrow, fixed-width rows with unique ``keys``.

    The table is broadcast if its row count is within the limit. Otherwise the join shuffles, and
    adaptive query execution (AQE) splits skewed partitions. AQE cannot do so in a streaming query
    or before an aggregation on the same keys; in those cases, set ``spread_by`` to a column of
    ``facts`` to salt the join. ``how`` is inner, left, semi or anti.
    """
    if is_broadcastable(table):
        return facts.join(F.broadcast(table), list(keys), how)
    if spread_by is None:
        return facts.join(table, list(keys), how)
    salted_facts = facts.withColumn("salt", F.pmod(F.hash(spread_by), F.lit(NUM_SALTS)))
    salted_table = table.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(NUM_SALTS - 1)))
    )
    return salted_facts.join(salted_table, [*keys, "salt"], how).drop("salt")


def skew_aware_lookup(
    facts: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    spread_by: Sequence[str],
) -> DataFrame:
    """Like :func:`lookup`, but salt only hot keys, for tables too large to replicate per salt."""
    if is_broadcastable(table):
        return facts.join(F.broadcast(table), list(keys), how)
    return salted_join(facts, table, keys, how, spread_by)


def salted_join(
    facts: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    spread_by: Sequence[str],
) -> DataFrame:
    """Run a shuffle join, salting hot keys in ``facts`` with a hash of the ``spread_by`` columns.

    An extra pass counts ``facts`` rows per key. By default a key gets one salt per 100,000 rows,
    and only ``table`` rows with hot keys are replicated. ``how`` is inner, left, semi or anti.
    """
    rows_per_salt = int(
        facts.sparkSession.conf.get(ROWS_PER_SALT_SETTING, str(DEFAULT_ROWS_PER_SALT))
    )
    if estimate_size_bytes(facts) <= rows_per_salt * _STORED_BYTES_PER_ROW:
        return facts.join(table, list(keys), how)
    key_hash = F.xxhash64(*keys)
    key_counts = facts.groupBy(key_hash.alias("key_hash")).count()
    hot_key_counts = (
        key_counts.filter(F.col("count") > rows_per_salt)
        .orderBy(F.desc("count"))
        .limit(MAX_HOT_KEYS)
    )
    hot_keys = materialize(
        hot_key_counts.select(
            "key_hash", F.ceil(F.col("count") / rows_per_salt).alias("n_salts")
        )
    )
    n_salts = F.coalesce("n_salts", F.lit(1))

    def add_salt(rows: DataFrame, salt: Column) -> DataFrame:
        joined = rows.withColumn("key_hash", key_hash).join(
            F.broadcast(hot_keys), "key_hash", "left"
        )
        return joined.withColumn("salt", salt).drop("key_hash", "n_salts")

    salted_facts = add_salt(facts, F.pmod(F.xxhash64(*spread_by), n_salts))
    salted_table = add_salt(table, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return salted_facts.join(salted_table, [*keys, "salt"], how).drop("salt")


def split_by_bloom_filter(
    facts: DataFrame, table: DataFrame, keys: Sequence[Column]
) -> tuple[DataFrame, DataFrame]:
    """Split ``facts`` into possible matches and definite non-matches with ``table`` on ``keys``.

    Only possible matches need to be shuffled for an exact join. The Bloom filter's broadcast size
    is bounded regardless of table size. The keys must have the same types in both DataFrames.
    """
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(key_hash, {shift}) & 63))"
        for shift in (32, 40, 48)
    )
    word_index = f"(key_hash & {BLOOM_FILTER_WORDS - 1})"
    position_exprs = [
        f"{word_index} DIV {_WORDS_PER_PAGE} AS page",
        f"int({word_index} % {_WORDS_PER_PAGE}) AS word",
    ]

    def add_bit_positions(rows: DataFrame) -> DataFrame:
        hashed = rows.withColumn("key_hash", F.xxhash64(*keys))
        return hashed.selectExpr("*", *position_exprs, f"{bitmask} AS bits")

    word_array_expr = (
        f"transform(sequence(0, {_WORDS_PER_PAGE - 1}), word -> words[word]) AS words"
    )
    pages = (
        add_bit_positions(table)
        .groupBy("page", "word")
        .agg(F.bit_or("bits").alias("bits"))
        .groupBy("page")
        .agg(F.expr("map_from_entries(collect_list(struct(word, bits))) AS words"))
        .selectExpr("page", word_array_expr)
    )
    joined = add_bit_positions(facts).join(F.broadcast(pages), "page", "left")
    may_match = F.expr("(coalesce(words[word], 0) & bits) = bits")
    return tuple(
        joined.filter(predicate).select(facts.columns)
        for predicate in (may_match, ~may_match)
    )


def time_bucketed_key(key: Sequence[str] = READING_KEY) -> list[Column]:
    """Bucket the key's timestamp so that consecutive readings share a Bloom filter entry."""
    key_exprs = {
        METER: F.col(METER).cast("bigint"),
        TS: time_slot(TS, TIME_BUCKET_MINUTES),
    }
    return [key_exprs.get(name, F.col(name)) for name in key]


def prefilter_by_days(
    facts: DataFrame, days: DataFrame, time_column: str = TS
) -> DataFrame:
    """Drop most unmatched facts before a :func:`lookup` by meter and day that needs a shuffle."""
    if is_broadcastable(days):
        return facts
    facts_with_day = facts.withColumn(DAY, F.to_date(time_column))
    candidates, _ = split_by_bloom_filter(
        facts_with_day, days, [F.col(METER).cast("bigint"), F.col(DAY)]
    )
    return candidates.select(facts.columns)


def get_meter_districts(meters: DataFrame) -> DataFrame:
    """Return ``meter_id`` and ``district_id`` for registered meters with a non-null district."""
    return meters.select(METER, DISTRICT).filter(F.col(DISTRICT).isNotNull())
