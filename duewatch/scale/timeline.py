"""Running aggregates and as-of lookups over each key's timeline.

A window function sends all rows of a key to one task. To avoid that skew, a heavy key's timeline is split
into one-minute slices. Each slice is its own window partition, and results are combined across slices using
a summary with one row per slice. Other keys have a single slice. In both cases the input is read once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duewatch.functions.clock import to_epoch_minutes, from_epoch_minutes
from duewatch.functions.columns import ColumnLike, as_column, zero_if_null
from duewatch.scale.skew import (
    preaggregate_heavy_keys,
    repartition_by_keys,
    is_heavy,
    estimate_num_partitions,
)
from duewatch.sources.workspace import materialize

# Number of slices used to spread a heavy key's probe rows that share the same date.
_SLICES_PER_DATE = 64


class RunningAggregate(NamedTuple):
    """An aggregate over the rows preceding or following the current row. `merge` combines two partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    looks_back: bool

    def over(
        self, value: Column, keys: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        """Aggregate `value` over the preceding or following rows, excluding the current row."""
        direction = F.asc if self.looks_back else F.desc
        window = Window.partitionBy(*keys).orderBy(*map(direction, order_cols))
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def max_before(value: ColumnLike) -> RunningAggregate:
    """Return a running maximum over the preceding rows."""
    return RunningAggregate(as_column(value), F.max, F.greatest, looks_back=True)


def min_after(value: ColumnLike) -> RunningAggregate:
    """Return a running minimum over the following rows."""
    return RunningAggregate(as_column(value), F.min, F.least, looks_back=False)


def sum_before(value: ColumnLike) -> RunningAggregate:
    """Return a running sum over the preceding rows."""
    return RunningAggregate(
        as_column(value),
        F.sum,
        lambda a, b: F.coalesce(a + zero_if_null(b), b),
        looks_back=True,
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    heavy: Sequence,
    **aggs: RunningAggregate,
) -> DataFrame:
    """Add a column for each running aggregate. The value is null where the window frame is empty.

    Args:
        keys: non-null columns that identify a timeline. `heavy` lists values of the first key.
        order_cols: a date or timestamp column, followed by tie-breaker columns.
    """
    if not heavy:
        return df.withColumns(
            {name: agg.over(agg.value, keys, order_cols) for name, agg in aggs.items()}
        )
    return _with_sliced_running_aggregates(
        df, keys, order_cols, heavy, to_epoch_minutes(order_cols[0]), F.lit(True), aggs
    )


def _with_sliced_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    heavy: Sequence,
    slice_id: Column,
    output_filter: Column,
    aggs: dict[str, RunningAggregate],
    min_partitions: int = 1,
) -> DataFrame:
    """Return the rows matching `output_filter` with their running aggregates, splitting heavy keys by `slice_id`.

    `slice_id` must follow the sort order. The first row of each slice also carries the slice's totals.
    Only those rows and the output rows are materialized. The output rows are then joined with the totals
    of the preceding or following slices.
    """
    slice_keys = [*keys, "_slice"]
    slice_window = Window.partitionBy(*slice_keys)
    is_first_in_slice = F.col("_slice").isNotNull() & (
        F.row_number().over(slice_window.orderBy(*order_cols)) == 1
    )
    within_slice_aggs = {
        name: agg.over(agg.value, slice_keys, order_cols) for name, agg in aggs.items()
    }
    slice_totals = {
        f"_all_{name}": agg.aggregate(agg.value).over(slice_window)
        for name, agg in aggs.items()
    }
    sliced_df = df.withColumn("_slice", F.when(is_heavy(keys[0], heavy), slice_id))
    partial_df = repartition_by_keys(
        sliced_df, min_partitions, *slice_keys
    ).withColumns({**within_slice_aggs, **slice_totals, "_opens": is_first_in_slice})
    materialized_df = materialize(partial_df.filter(output_filter | F.col("_opens")))

    cross_slice_aggs = [
        agg.over(F.col(f"_all_{name}"), keys, ["_slice"]).alias(f"_far_{name}")
        for name, agg in aggs.items()
    ]
    cross_slice_df = materialized_df.filter("_opens").select(
        *slice_keys, *cross_slice_aggs
    )
    merged_aggs = {
        name: agg.merge(F.col(name), F.col(f"_far_{name}"))
        for name, agg in aggs.items()
    }
    filtered_df = materialized_df.filter(output_filter)
    output_cols = [*df.columns, *aggs]
    merged_df = (
        filtered_df.dropna(subset=["_slice"])
        .join(cross_slice_df, slice_keys, "left")
        .withColumns(merged_aggs)
    )
    return (
        filtered_df.filter(F.col("_slice").isNull())
        .select(*output_cols)
        .union(merged_df.select(*output_cols))
    )


def aggregate_as_of(
    probes_df: DataFrame,
    events_df: DataFrame,
    key: str,
    time_cols: tuple[str, str],
    heavy: Sequence,
    *,
    ties_are_earlier: bool = True,
    **aggs: RunningAggregate,
) -> DataFrame:
    """Add to each probe row the running aggregates over events with the same key, as of the probe's time.

    Both inputs are unioned into one sorted timeline, so the work is linear in their sizes, whereas a join
    on the key would pair every probe with every event.

    Args:
        time_cols: the names of the probe and event time columns.
        ties_are_earlier: whether an event with the same timestamp as a probe is ordered before it.
    """
    probe_time_col, event_time_col = time_cols
    event_values = [agg.value.alias(f"_event_{name}") for name, agg in aggs.items()]
    event_rows_df = events_df.dropna(subset=[key, event_time_col]).select(
        key, F.col(event_time_col).alias("_time"), *event_values
    )
    probe_rows_df = probes_df.select(
        key,
        F.col(probe_time_col).alias("_time"),
        F.struct(*probes_df.columns).alias("_probe"),
    )
    event_aggs = {
        name: agg._replace(value=F.col(f"_event_{name}")) for name, agg in aggs.items()
    }
    is_probe = F.col("_probe").isNotNull()
    min_partitions = estimate_num_partitions(events_df)

    # Events with the same timestamp cannot be split across slices, so pre-aggregate them.
    per_timestamp_aggs = {f"_event_{name}": agg.aggregate for name, agg in aggs.items()}
    event_rows_df = preaggregate_heavy_keys(
        event_rows_df, key, "_time", heavy, min_partitions, **per_timestamp_aggs
    )
    timeline_df = event_rows_df.unionByName(probe_rows_df, allowMissingColumns=True)
    timeline_df = timeline_df.withColumn(
        "_comes_last", is_probe if ties_are_earlier else ~is_probe
    )
    order_cols = ["_time", "_comes_last"]
    if heavy:
        result_df = _with_sliced_running_aggregates(
            timeline_df,
            [key],
            order_cols,
            heavy,
            _timeline_slice_id(),
            is_probe,
            event_aggs,
            min_partitions,
        )
    else:
        result_df = with_running_aggregates(
            repartition_by_keys(timeline_df, min_partitions, key),
            [key],
            order_cols,
            heavy,
            **event_aggs,
        ).filter(is_probe)
    return result_df.select("_probe.*", *aggs)


def _timeline_slice_id() -> Column:
    """Return a slice id per minute, preceded by dedicated slices for its exact start, where all date values fall."""
    minute = to_epoch_minutes("_time")
    is_after_minute_start = F.col("_time").cast("timestamp_ntz") > from_epoch_minutes(
        minute
    )
    slice_offset = F.col("_comes_last").cast("int") * _SLICES_PER_DATE + F.pmod(
        F.hash("_probe"), _SLICES_PER_DATE
    )
    return minute * (2 * _SLICES_PER_DATE + 1) + F.when(
        is_after_minute_start, 2 * _SLICES_PER_DATE
    ).otherwise(slice_offset)
