import numpy as np
import pytest

from meterlab.llm import arrays, batches, exchange
from meterlab.llm.exchange import Exchange
from tests.llm.corpora import collect_sorted_rows

FIELDS = {"numbers": np.int64, "pairs": (np.float32, (2,))}


@pytest.mark.parametrize(
    "max_fan_out", [exchange.MAX_FAN_OUT, 10], ids=["direct", "relayed"]
)
def test_routes_each_record_to_its_shard_exactly_once(spark, monkeypatch, max_fan_out):
    monkeypatch.setattr(exchange, "MAX_FAN_OUT", max_fan_out)
    shuffle = Exchange(53, FIELDS, compressed=["pairs"])

    def send(record_batches):
        for numbers in (batch["id"].to_numpy() for batch in record_batches):
            pairs = np.column_stack([numbers, -numbers])
            yield shuffle.send(
                {"shard": numbers % 53, "numbers": numbers, "pairs": pairs}
            )

    def summarize_shard(records):
        is_intact = np.array_equal(
            records["pairs"], np.outer(records["numbers"], [1, -1])
        )
        return {"numbers": [sorted(records["numbers"])], "is_intact": [is_intact]}

    blocks_df = batches.map_partitions(spark.range(0, 5000, 1, 9), send, shuffle.schema)
    result_df = shuffle.reduce(
        blocks_df, summarize_shard, "numbers array<long>, is_intact boolean"
    )
    assert collect_sorted_rows(result_df) == [
        (list(range(shard, 5000, 53)), True) for shard in range(53)
    ]


@pytest.mark.parametrize("n_shards", [100, 8192, 8193, 20_000_000])
def test_blocks_stay_large_regardless_of_shard_count(n_shards):
    numbers = np.arange(600_000)
    records = {
        "shard": arrays.hash_to_shard(arrays.mix64(numbers), n_shards),
        "numbers": numbers,
    }
    blocks = Exchange(n_shards, {"numbers": np.int64}).send(records)
    assert len(blocks["shard"]) <= len(numbers) / 70


def test_relay_combiner_deduplicates_hot_key(spark, monkeypatch):
    def deduplicate(records, n_shards):
        _, first_indices = np.unique(records["numbers"], return_index=True)
        return {name: values[first_indices] for name, values in records.items()}

    monkeypatch.setattr(exchange, "MAX_FAN_OUT", 3)
    shuffle = Exchange(4, {"numbers": np.int64}, combine=deduplicate)
    hot_records = {"shard": np.full(10, 3), "numbers": np.full(10, 7)}
    input_df = spark.range(0, 8, 1, 8)
    blocks_df = batches.map_partitions(
        input_df, lambda _: [shuffle.send(hot_records)], shuffle.schema
    )
    assert collect_sorted_rows(shuffle.reduce(blocks_df, dict, "numbers long")) == [
        (7,),
        (7,),
    ]
