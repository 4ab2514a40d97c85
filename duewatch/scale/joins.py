"""Join helpers for skewed and nullable join keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duewatch.scale.day_sets import single_bit
from duewatch.scale.skew import (
    find_heavy_keys,
    is_heavy,
    get_shuffle_partitions,
    estimate_num_partitions,
)

MAX_BROADCAST_ROWS = 100_000

_MIN_SALTS = 64

# Bloom filter sizing, in 64-bit words. The false positive rate is about 3%, and rises once the size cap is reached.
_KEYS_PER_WORD = 8
_BITS_PER_KEY = 4
_MAX_FILTER_WORDS = 1 << 21


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str,
    heavy: Sequence,
) -> DataFrame:
    """Run `df.join(lookup_df, on, how)` with salting to avoid stragglers. Supports inner, left, semi and anti joins.

    Rows whose first join key is in `heavy` are salted across many tasks, and the key's lookup rows are
    replicated for each salt value. Other keys are joined as usual, and Spark still broadcasts the
    lookup table if it is small enough.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if not heavy:
        return df.join(lookup_df, join_keys, how)
    num_salts = max(get_shuffle_partitions(df), _MIN_SALTS)
    is_heavy_key = is_heavy(join_keys[0], heavy)
    # The partition id spreads out exact duplicates and, unlike a random number, is stable across task retries.
    hashable_cols = [name for name, dtype in df.dtypes if "map<" not in dtype]
    salt = F.pmod(F.hash(F.spark_partition_id(), *hashable_cols), num_salts)
    salted_df = df.withColumn("_salt", F.when(is_heavy_key, salt).otherwise(0))
    salt_values = F.sequence(F.lit(0), F.when(is_heavy_key, num_salts - 1).otherwise(0))
    return salted_df.join(
        lookup_df.withColumn("_salt", F.explode(salt_values)),
        [*join_keys, "_salt"],
        how,
    ).drop("_salt")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join a narrow, typically small lookup table whose low-cardinality key would skew a shuffle.

    The lookup table is broadcast if it has at most `max_broadcast_rows` rows. Otherwise the join is salted.
    """
    if len(lookup_df.select(key).take(max_broadcast_rows + 1)) <= max_broadcast_rows:
        return df.join(F.broadcast(lookup_df), key, how)
    return salted_join(df, lookup_df, key, how, find_heavy_keys(key, df))


def null_safe_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run an inner, left, semi or anti join in which null keys match each other."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(other_key))
        for key, other_key in key_aliases.items()
    ]
    return df.join(other.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def split_by_key_membership(
    df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose keys may be in `other` and rows whose keys definitely are not.

    Only the first DataFrame has to be shuffled for a join. The split uses a broadcast Bloom filter of
    bounded size, so it does not shuffle `df`. Null is treated as a regular key value.
    """
    if estimate_num_partitions(df) == 1:
        return df, df.limit(0)
    num_words = min(other.count() // _KEYS_PER_WORD + 1, _MAX_FILTER_WORDS)
    key_hash = F.xxhash64(*keys)
    word_index = F.pmod(F.shiftright(key_hash, 6 * _BITS_PER_KEY), F.lit(num_words))
    bit_positions = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    key_mask = reduce(Column.bitwiseOR, map(single_bit, bit_positions))
    # Cast the keys first: equal values only hash equally if they have the same type.
    other_keys_df = other.select(
        *(F.col(key).cast(df.schema[key].dataType) for key in keys)
    )
    bloom_filter_df = other_keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(key_mask).alias("_seen")
    )
    probed_df = df.withColumn("_word", word_index).join(
        F.broadcast(bloom_filter_df), "_word", "left"
    )
    may_match = F.coalesce("_seen", F.lit(0)).bitwiseAND(key_mask) == key_mask
    return probed_df.filter(may_match).select(*df.columns), probed_df.filter(
        ~may_match
    ).select(*df.columns)
