"""Data freshness metrics per partner and branch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duewatch.functions.clock import format_date
from duewatch.functions.columns import zero_if_null
from duewatch.operators.partners import only_listed
from duewatch.scale.joins import salted_join
from duewatch.scale.ranking import with_rank
from duewatch.scale.skew import find_heavy_keys

BRANCH_KEYS = ("partner_id", "tax_id")


def branch_freshness(deliveries: DataFrame) -> DataFrame:
    """Return the latest dates and totals for each branch, identified by partner id and nullable tax id.

    This is the daily check's only scan of the deliveries. Partial aggregation runs within each task,
    so skewed partners do not skew the shuffle.
    """
    return deliveries.groupBy(*BRANCH_KEYS).agg(
        F.max("invoice_date").alias("last_invoice_date"),
        F.max("file_date").alias("last_file_date"),
        F.sum("line_count").alias("total_lines"),
        F.count("*").alias("row_count"),
    )


def partner_freshness(deliveries: DataFrame) -> DataFrame:
    """Return the latest dates and row count for each partner, across all its tax ids."""
    return deliveries.groupBy("partner_id").agg(
        F.max("invoice_date").alias("last_invoice_date"),
        F.max("file_date").alias("last_file_date"),
        F.count("*").alias("row_count"),
    )


def get_latest_load_times(deliveries: DataFrame) -> DataFrame:
    """Return the latest load timestamp for each partner."""
    return deliveries.groupBy("partner_id").agg(
        F.max("loaded_at").alias("last_loaded_at")
    )


def rank_by_staleness(freshness: DataFrame, registry: DataFrame) -> DataFrame:
    """Rank the branches of registered partners in `sort_pos` by last file date, oldest first."""
    branches = only_listed(freshness, registry).drop("row_count")
    return with_rank(branches, "sort_pos", by=["last_file_date", *BRANCH_KEYS])


def join_registry_freshness(
    registry: DataFrame, freshness: DataFrame, heavy_keys: Sequence
) -> DataFrame:
    """Left-join the registry to `freshness` on `partner_id`.

    `heavy_keys` lists the partner ids that are skewed in the registry.
    """
    return salted_join(registry, freshness, "partner_id", "left", heavy_keys)


def format_freshness_report(registry: DataFrame, freshness: DataFrame) -> DataFrame:
    """Format the output of `join_registry_freshness` for display: dates as text and null line totals as 0."""
    return join_registry_freshness(
        registry, freshness, find_heavy_keys("partner_id", registry)
    ).select(
        "registry_pos",
        "partner_id",
        "tax_id",
        "partner_name",
        format_date("last_invoice_date").alias("last_invoice_text"),
        format_date("last_file_date").alias("last_file_text"),
        zero_if_null("total_lines").alias("total_lines"),
    )


def find_partners_without_dated_file(
    registry: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Return the registry rows whose partner has no delivery with a file date, with a `reason`."""
    partners = join_registry_freshness(
        registry, partner_freshness(deliveries), find_heavy_keys("partner_id", registry)
    )
    return partners.filter(F.col("last_file_date").isNull()).select(
        "registry_pos",
        "partner_id",
        "partner_name",
        "owner_name",
        zero_if_null("row_count").alias("undated_rows"),
        F.when(F.col("row_count").isNull(), "no_deliveries")
        .otherwise("no_dated_delivery")
        .alias("reason"),
    )
