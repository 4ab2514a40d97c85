"""Lookups against the partner registry, exemption list and skip list.

These tables grow with the number of partners, so none has a broadcast hint: Spark broadcasts a table
only if it is below the session's broadcast threshold, and shuffles it otherwise.

Semi and anti joins are avoided because Spark pushes them below aggregations, which can shuffle and
sort every delivery by partner instead of just a few aggregated rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duewatch.scale.joins import salted_join


def distinct_keys(listing: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct combinations of `columns`, excluding any that contain a null."""
    # Grouping by a struct forces a separate shuffle for a downstream join. AQE skew join optimization
    # applies only if both sides come directly from a shuffle.
    return (
        listing.dropna(subset=columns)
        .select(F.struct(*columns).alias("key"))
        .distinct()
        .select("key.*")
    )


def distinct_partner_ids(listing: DataFrame) -> DataFrame:
    """Return the distinct non-null `partner_id` values in `listing`."""
    return distinct_keys(listing, "partner_id")


def only_listed(rows: DataFrame, listing: DataFrame, heavy: Sequence = ()) -> DataFrame:
    """Return the rows whose `partner_id` is in `listing`."""
    return salted_join(
        rows, distinct_partner_ids(listing), "partner_id", "inner", heavy
    )


def without_listed(
    rows: DataFrame, listing: DataFrame, heavy: Sequence = ()
) -> DataFrame:
    """Return the rows whose `partner_id` is null or not in `listing`."""
    return (
        with_match_flag(rows, listing, "_is_listed", heavy=heavy)
        .filter(~F.col("_is_listed"))
        .drop("_is_listed")
    )


def filter_monitored(
    rows: DataFrame, registry: DataFrame, exemptions: DataFrame
) -> DataFrame:
    """Return the rows whose partner is registered and not exempt."""
    return without_listed(only_listed(rows, registry), exemptions)


def with_match_flag(
    rows: DataFrame,
    listing: DataFrame,
    flag_col: str,
    on: Sequence[str] = ("partner_id",),
    heavy: Sequence = (),
) -> DataFrame:
    """Add a boolean column `flag_col` indicating whether each row matches `listing` on the join keys `on`."""
    flagged_keys = distinct_keys(listing, *on).withColumn(flag_col, F.lit(True))
    return salted_join(rows, flagged_keys, on, "left", heavy).withColumn(
        flag_col, F.col(flag_col).isNotNull()
    )


def get_skips_for_date(skips: DataFrame, run_date: date) -> DataFrame:
    """Return the skip list entries for `run_date`."""
    return skips.filter(F.col("run_date") == F.lit(run_date))


def deduplicate_registry(registry: DataFrame, *columns: str) -> DataFrame:
    """Return one row per partner, taking `columns` from its first row by `registry_pos`."""
    return registry.groupBy("partner_id").agg(
        *(F.min_by(name, "registry_pos").alias(name) for name in columns)
    )
