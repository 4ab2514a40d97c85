"""Partition sizing and data skew handling for heavy keys, which have too many rows for a single task."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Approximate row count at which a key is considered heavy and split across tasks.
HEAVY_ROWS_SETTING = "spark.duewatch.heavyKeyRows"
DEFAULT_HEAVY_ROWS = 100_000

# Target number of rows per task for aggregations and sorts.
TASK_ROWS_SETTING = "spark.duewatch.taskRows"
DEFAULT_TASK_ROWS = 1_000_000

# Maximum number of keys to split. Any remaining key accounts for less than 0.1% of the rows.
MAX_HEAVY_KEYS = 1000

_HEAVY_KEY_SAMPLE_ROWS = 100
_MIN_BYTES_PER_KEY = 2

Transform = Callable[[DataFrame], DataFrame]
Aggregate = Callable[[Column], Column]


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions, before AQE coalescing."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(df: DataFrame) -> int:
    """Estimate how many partitions `df` needs. Runs a count, which is cheap for Parquet, unless `df` is clearly small."""
    rows_per_task = int(
        df.sparkSession.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS))
    )
    if _estimate_size_bytes(df) < rows_per_task * _MIN_BYTES_PER_KEY:
        return 1
    return max(ceil(df.count() / rows_per_task), 1)


def repartition_by_keys(df: DataFrame, min_partitions: int, *keys: str) -> DataFrame:
    """Repartition by `keys` into at least `min_partitions` partitions.

    By default, Spark never exceeds the configured shuffle partition count, and coalesces partitions by
    compressed size. Narrow rows need many times that size when they are aggregated or sorted.
    """
    return (
        df.repartition(max(min_partitions, get_shuffle_partitions(df)), *keys)
        if min_partitions > 1
        else df.repartition(*keys)
    )


def find_heavy_keys(key: str, *dfs: DataFrame) -> list:
    """Return the values of `key` that have too many rows across `dfs` for one task; None represents null.

    Runs a job over a sample of the key column, unless the inputs are too small to contain a heavy key.
    The result only affects how work is distributed: every function that accepts it returns the same rows
    for any list of keys.
    """
    keys_df = reduce(DataFrame.union, (df.select(key) for df in dfs))
    row_threshold = int(
        keys_df.sparkSession.conf.get(HEAVY_ROWS_SETTING, str(DEFAULT_HEAVY_ROWS))
    )
    if _estimate_size_bytes(keys_df) < row_threshold * _MIN_BYTES_PER_KEY:
        return []
    fraction = min(1.0, _HEAVY_KEY_SAMPLE_ROWS / row_threshold)
    counts_df = (
        keys_df.sample(fraction, seed=0)
        .groupBy(key)
        .count()
        .filter(F.col("count") >= row_threshold * fraction)
    )
    return [
        row[0]
        for row in counts_df.orderBy(F.desc("count")).limit(MAX_HEAVY_KEYS).collect()
    ]


def _estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimiser's size estimate, derived from the input files without scanning them."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_heavy(key: str, heavy: Sequence) -> Column:
    """Check whether the value of `key` is in `heavy`. The result is never null."""
    is_listed = F.col(key).isin([value for value in heavy if value is not None])
    return (
        F.col(key).isNull() | is_listed
        if None in heavy
        else F.col(key).isNotNull() & is_listed
    )


def apply_with_single_shuffle(
    df: DataFrame, key: str, heavy: Sequence, transform: Transform
) -> DataFrame:
    """Apply `transform`, a chain of aggregations and windows whose keys all include `key`, in one scan.

    Without heavy keys, all steps reuse a single shuffle by `key`. A heavy key would skew that shuffle, so in
    that case each step shuffles by its full set of keys after map-side partial aggregation.
    """
    return transform(df if heavy else df.repartition(key))


def preaggregate_heavy_keys(
    df: DataFrame,
    key: str,
    time_col: str,
    heavy: Sequence,
    min_partitions: int,
    **aggs: Aggregate,
) -> DataFrame:
    """Pre-aggregate each heavy key to one row per `time_col` value and input partition.

    `aggs` maps each value column to an aggregate function, which must be able to merge its own partial
    results, as `max` does.
    """
    if not heavy:
        return df
    salted_df = df.withColumn(
        "_salt", F.when(is_heavy(key, heavy), F.hash(F.spark_partition_id(), time_col))
    )
    return _aggregate_by_keys(
        repartition_by_keys(salted_df, min_partitions, key, "_salt"),
        [key, time_col, "_salt"],
        aggs,
    ).drop("_salt")


def aggregate_daily_totals(
    df: DataFrame,
    key: str,
    day_col: str,
    heavy: Sequence,
    min_partitions: int,
    **aggs: Aggregate,
) -> DataFrame:
    """Aggregate to one row per key and day, partitioned by key into at least `min_partitions` partitions.

    See `preaggregate_heavy_keys` for the requirements on `aggs`.
    """
    return _aggregate_by_keys(
        repartition_by_keys(
            preaggregate_heavy_keys(df, key, day_col, heavy, min_partitions, **aggs),
            min_partitions,
            key,
        ),
        [key, day_col],
        aggs,
    )


def _aggregate_by_keys(
    df: DataFrame, keys: Sequence[str], aggs: dict[str, Aggregate]
) -> DataFrame:
    return df.groupBy(*keys).agg(
        *(agg_func(F.col(name)).alias(name) for name, agg_func in aggs.items())
    )
