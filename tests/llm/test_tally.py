from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cardtrail.llm.support import tally
from cardtrail.llm.support.arrays import sort_hashes
from cardtrail.storage.scratch import materialize


@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 9)))
def test_hash_sort_is_stable(values):
    sorted_hashes, indices = sort_hashes(np.array(values, np.uint64))
    assert list(zip(sorted_hashes.tolist(), indices.tolist())) == sorted(
        zip(values, range(len(values)))
    )


@pytest.mark.parametrize(
    "max_shards", [4, 1000], ids=["through two levels of relays", "directly"]
)
def test_each_block_receives_global_totals_for_its_keys(spark, monkeypatch, max_shards):
    def generate_block_counts(block_id):
        rng = np.random.default_rng(block_id)
        keys = np.unique(
            rng.zipf(1.2, 100 * (block_id > 0)).astype(np.uint64)
            * np.uint64(0x9E3779B97F4A7C15)
        )
        return keys, rng.choice([0, 1, 254, 255, 2**40], len(keys))

    monkeypatch.setattr(tally, "KEYS_PER_SHARD", 50)
    monkeypatch.setattr(tally, "MAX_SHARDS_PER_BLOCK", max_shards)
    blocks_df = materialize(spark.range(20).toDF("block"))
    expected = Counter()
    for block_id in range(20):
        expected.update(dict(zip(*generate_block_counts(block_id))))
    actual = tally.aggregate_counts(
        blocks_df,
        lambda row: generate_block_counts(row["block"].as_py()),
        expected_keys=2000,
    ).toArrow()
    assert sorted(actual["block"].to_pylist()) == list(range(1, 20))
    assert sum(actual["n_distinct"].to_pylist()) == len(+expected)
    for block_id, totals in zip(actual["block"].to_pylist(), actual["totals"]):
        assert tally.read_totals(totals).tolist() == [
            expected[key] for key in generate_block_counts(block_id)[0]
        ]
