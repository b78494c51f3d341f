import numpy as np
import pytest

from closebook.llm import blocks
from closebook.llm.arrays import mix64
from closebook.llm.blocks import BLOCK_SCHEMA, ShardRouter, from_blocks


def collect_shuffled_blocks(spark, n_records, n_shards):
    """Shuffle `(n, -n)` records to their shards, packing 200 at a time, and collect the resulting blocks."""
    router = ShardRouter(n_shards, lambda keys, _: mix64(keys))

    def pack_batches(batches):
        for batch in batches:
            keys = batch["id"].to_numpy()
            for start in range(0, len(keys), 200):
                yield router.pack(keys[start : start + 200], -keys[start : start + 200])

    return router.forward(
        spark.range(n_records, numPartitions=3).mapInArrow(pack_batches, BLOCK_SCHEMA)
    ).toArrow()


@pytest.mark.parametrize("direct_shards, records_per_block", [(400, 1), (399, 20)])
def test_routes_each_record_to_its_shard_exactly_once(
    spark, monkeypatch, direct_shards, records_per_block
):
    monkeypatch.setattr(blocks, "MAX_DIRECT_SHARDS", direct_shards)
    shuffled_blocks = collect_shuffled_blocks(spark, 12_000, 400)
    keys, values = from_blocks(shuffled_blocks, 2)
    assert np.array_equal(np.sort(keys), np.arange(12_000)) and np.array_equal(
        values, -keys
    )
    assert len(keys) >= records_per_block * len(shuffled_blocks)
    for shard in range(400):
        keys, _ = from_blocks(
            shuffled_blocks.filter(shuffled_blocks["shard"].to_numpy() == shard), 2
        )
        assert (mix64(keys) % 400 == shard).all()


def test_handles_relays_shared_across_tasks_and_empty_input(spark, monkeypatch):
    monkeypatch.setattr(blocks, "MAX_DIRECT_SHARDS", 1)
    assert sorted(from_blocks(collect_shuffled_blocks(spark, 1000, 5), 2)[0]) == list(
        range(1000)
    )
    assert len(collect_shuffled_blocks(spark, 0, 5)) == 0
