"""Sets of days encoded as bitmasks, which are much cheaper to aggregate and shuffle than individual dates."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duewatch.scale.skew import get_shuffle_partitions

# Leave the sign bit unused so that arithmetic on a mask cannot overflow.
_DAYS_PER_MASK = 63


def single_bit(position: Column) -> Column:
    """Return a 64-bit integer with only the bit at `position` (0 to 63) set."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), position)


def lowest_set_bit(mask: Column) -> Column:
    """Return the position of the lowest set bit in a positive integer."""
    return F.bit_count(mask.bitwiseXOR(mask - 1)) - 1


def _block_and_bit(day_number: Column) -> tuple[Column, Column]:
    return F.floor(day_number / _DAYS_PER_MASK).cast("int"), F.pmod(
        day_number, _DAYS_PER_MASK
    )


def build_day_spans(
    df: DataFrame, key: str, day_col: str, next_day_col: str
) -> DataFrame:
    """Return distinct non-null (`key`, `day_col`) pairs with the key's next day in `next_day_col` (null if none).

    Days are shuffled and sorted as bitmasks, and unpacked only at the end. The result is partitioned by
    key and has at most one row per key and calendar day, however skewed the input is.
    """
    block, bit = _block_and_bit(F.unix_date(day_col))
    masks_df = (
        df.dropna(subset=[key, day_col])
        .groupBy(key, F.date_from_unix_date(block * _DAYS_PER_MASK).alias("_start"))
        .agg(F.bit_or(single_bit(bit)).alias("_mask"))
        # Set the partition count explicitly, or AQE would coalesce partitions based on the masks' small size.
        .repartition(get_shuffle_partitions(df), key)
    )
    first_day = F.date_add("_start", lowest_set_bit(F.col("_mask")))
    set_bits_df = (
        masks_df.withColumn(
            "_next_first_day",
            F.lead(first_day).over(Window.partitionBy(key).orderBy("_start")),
        )
        .withColumn("_bit", F.explode(F.sequence(F.lit(0), F.lit(_DAYS_PER_MASK - 1))))
        .filter(F.bit_get("_mask", "_bit") == 1)
    )
    current_day = F.date_add("_start", F.col("_bit"))
    higher_bits = F.call_function("shiftright", F.col("_mask"), F.col("_bit") + 1)
    next_day = F.when(higher_bits == 0, F.col("_next_first_day")).otherwise(
        F.date_add(current_day, lowest_set_bit(higher_bits) + 1)
    )
    return set_bits_df.select(
        key, current_day.alias(day_col), next_day.alias(next_day_col)
    )


class DayBitmapRange:
    """A fixed date range whose subsets are encoded as arrays of bitmasks, with one bit per day."""

    def __init__(self, first: date, last: date) -> None:
        self._first = first
        self._blocks = max((last - first).days, 0) // _DAYS_PER_MASK + 1

    def collect(self, day_cols: Sequence[str]) -> Column:
        """Aggregate the days found in any of the columns into a bitmap."""
        positions = [self._place(column) for column in day_cols]

        def aggregate_block(block_index: int) -> Column:
            bits = (
                F.when(block == block_index, single_bit(bit)).otherwise(0)
                for block, bit in positions
            )
            return F.bit_or(reduce(Column.bitwiseOR, bits))

        return F.array(*map(aggregate_block, range(self._blocks)))

    def contains(self, bitmap_col: str, day_col: str) -> Column:
        """Check whether a bitmap from `collect` contains a day, which must be within the date range."""
        block, bit = self._place(day_col)
        return F.bit_get(F.get(bitmap_col, block), bit) == 1

    def _place(self, day_col: str) -> tuple[Column, Column]:
        return _block_and_bit(F.datediff(day_col, F.lit(self._first)))
