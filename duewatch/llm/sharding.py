"""Sharding by jump consistent hashing (Lamping and Veach, 2014)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duewatch.llm.frames import pack_row, stored, unpack_row
from duewatch.scale.joins import lookup_join
from duewatch.scale.ranking import with_rank

# Multiplier of the linear congruential generator used in the paper.
_JUMP_HASH_MULTIPLIER = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Return the shard for each 64-bit key.

    Each key seeds an increasing sequence of shard numbers and is assigned the last one below `n_shards`. Adding a
    shard therefore moves about 1 / (n + 1) of the keys, all to the new shard, and no lookup table is needed.
    """
    shards = np.zeros(len(keys), np.int32)
    active_indices = np.arange(len(keys))
    states = keys.astype(np.uint64)
    while len(active_indices):
        states = states * _JUMP_HASH_MULTIPLIER + np.uint64(1)
        next_shards = (shards[active_indices] + 1.0) * (2.0**31 / ((states >> 33) + 1))
        in_range = next_shards < n_shards
        active_indices = active_indices[in_range]
        states = states[in_range]
        shards[active_indices] = next_shards[in_range]
    return shards


def shard_for_key(key_col: str, n_shards: int) -> Column:
    """Compute the shard from a hash of `key_col` cast to string. All null keys map to the same shard."""
    if not 1 <= n_shards < 1 << 31:
        raise ValueError("n_shards must be a positive 32-bit number")

    @F.arrow_udf("int")
    def jump(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy(), n_shards))

    return jump(F.xxhash64(F.col(key_col).cast("string")))


def assign_shards(docs: DataFrame, n_shards: int, key_col: str = "doc_id") -> DataFrame:
    """Add `shard`, which depends only on the key and `n_shards`, and `slot`, the row's zero-based index in its shard.

    Slots are contiguous and ordered by key (nulls last), then by row hash, so duplicate rows get adjacent slots.
    Every row is returned regardless of its text. Rows are ranked over range partitions of the whole table, so a
    large shard or hot key is not processed by a single task.
    """
    keyed_df = docs.select(
        pack_row(),
        shard_for_key(key_col, n_shards).alias("shard"),
        F.col(key_col).alias("key"),
        F.xxhash64(F.to_json(pack_row())).alias("content"),
        F.monotonically_increasing_id().alias("copy"),
    )
    ranked_df = with_rank(stored(keyed_df), "rank", ["shard", "key", "content", "copy"])
    first_ranks_df = stored(
        ranked_df.groupBy("shard").agg(F.min("rank").alias("first_rank"))
    )
    joined_df = lookup_join(ranked_df, first_ranks_df, "shard", "inner")
    return unpack_row(
        joined_df, shard=F.col("shard"), slot=F.col("rank") - F.col("first_rank")
    )
