"""Tests for jump consistent hashing: its guarantees and parity with the published algorithm."""

from collections import defaultdict

import numpy as np
import pytest

from duewatch.llm.sharding import assign_shards, jump_hash, shard_for_key
from tests.llm.corpus import (
    assert_clashing_columns_kept,
    create_documents_df,
    edge_case_rows,
    with_clashing_columns,
)
from tests.support import assert_same_rows

KEYS = np.random.default_rng(0).integers(-(2**63), 2**63, 20_000)


def reference_shard(key, n_shards):
    shard, next_shard = -1, 0
    while next_shard < n_shards:
        key = (key * 2862933555777941757 + 1) % 2**64
        shard = next_shard
        next_shard = int((next_shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


@pytest.mark.parametrize("n_shards", [1, 8, 1000, 2**31 - 1])
def test_matches_reference_implementation(n_shards):
    assert jump_hash(KEYS[:500], n_shards).tolist() == [
        reference_shard(key, n_shards) for key in KEYS[:500].tolist()
    ]


def test_adding_shard_moves_keys_only_to_new_shard_and_stays_balanced():
    before = jump_hash(KEYS, 8)
    after = jump_hash(KEYS, 9)
    assert set(after[before != after]) == {8}
    assert np.bincount(after) == pytest.approx([len(KEYS) / 9] * 9, rel=0.08)


def test_slots_are_contiguous_and_independent_of_partitioning(strained_spark):
    rows = [*((i, "text") for i in range(100)), *[(7, "hot")] * 60, *edge_case_rows()]
    docs_df = with_clashing_columns(
        create_documents_df(strained_spark, rows), "Slot", "key", "rank"
    )
    result = assign_shards(docs_df, 8).collect()
    slots_by_shard = defaultdict(list)
    shards_by_doc = defaultdict(set)
    for row in result:
        slots_by_shard[row.shard].append(row.slot)
        shards_by_doc[row.doc_id].add(row.shard)
    assert len(result) == len(rows) and set(slots_by_shard) == set(range(8))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_doc.values())
    assert_same_rows(assign_shards(docs_df.repartition(3), 8), result)
    assert_clashing_columns_kept(result)


def test_accepts_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(create_documents_df(spark, []), 8).collect() == []
    with pytest.raises(ValueError, match="n_shards"):
        shard_for_key("doc_id", 0)
