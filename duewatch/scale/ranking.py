"""Global ranking without moving the whole table into a single partition."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from duewatch.sources.schemas import BIGINT, INT, struct_of
from duewatch.sources.small_frames import create_literal_df
from duewatch.sources.workspace import materialize

_OFFSETS = struct_of(_range=INT, _rows_before=BIGINT, _first_rank=BIGINT)


def with_rank(
    df: DataFrame,
    rank_col: str,
    by: Sequence[str],
    descending: bool = False,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Add `rank_col`, the global SQL RANK ordered by the `by` columns with nulls last.

    Rows are range-partitioned and ranked within each partition. One summary row per partition then
    provides the offset that converts local ranks to global ranks.

    Args:
        spread_by: columns that distinguish tied rows, so that a large tie can span several partitions.
    """
    sort_order = [
        (F.desc_nulls_last if descending else F.asc_nulls_last)(column) for column in by
    ]
    partitioned_df = df.repartitionByRange(*sort_order, *spread_by).withColumn(
        "_range", F.spark_partition_id()
    )
    # Range boundaries come from sampling, so materialize the result before using it twice.
    ranked_df = materialize(
        partitioned_df.withColumn(
            "_rank", F.rank().over(Window.partitionBy("_range").orderBy(*sort_order))
        )
    )
    stats_df = ranked_df.groupBy("_range").agg(
        F.count("*").alias("size"),
        F.min_by(F.struct(*by), "_rank").alias("first_value"),
        F.max_by(F.struct(*by), "_rank").alias("last_value"),
        F.max("_rank").alias("last_rank"),
    )
    range_stats = sorted(stats_df.collect(), key=lambda stats: stats["_range"])
    offsets_df = create_literal_df(
        df.sparkSession, list(_compute_range_offsets(range_stats)), _OFFSETS
    )
    global_rank = F.when(F.col("_rank") == 1, F.col("_first_rank")).otherwise(
        F.col("_rows_before") + F.col("_rank")
    )
    return ranked_df.join(F.broadcast(offsets_df), "_range").select(
        *df.columns, global_rank.alias(rank_col)
    )


def _compute_range_offsets(
    range_stats: Iterable[Row],
) -> Iterator[tuple[int, int, int]]:
    """Yield each range's id, row offset and first global rank, accounting for ties that span ranges."""
    rows_before = 0
    previous_value = None
    previous_rank = 0
    for stats in range_stats:
        first_rank = (
            previous_rank if stats.first_value == previous_value else rows_before + 1
        )
        yield stats["_range"], rows_before, first_rank
        previous_value = stats.last_value
        previous_rank = (
            first_rank if stats.last_rank == 1 else rows_before + stats.last_rank
        )
        rows_before += stats.size
