"""Partner delivery volumes: monthly aggregates, daily anomalies and estimates of missing data."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duewatch.functions.business_days import (
    count_business_days,
    is_business_day,
    count_weekdays_after,
)
from duewatch.functions.clock import start_of_month
from duewatch.functions.columns import first_matching_label, zero_if_null
from duewatch.functions.text import normalize_name
from duewatch.operators.partners import deduplicate_registry, only_listed
from duewatch.params import RunParams
from duewatch.scale.day_sets import single_bit
from duewatch.scale.joins import salted_join
from duewatch.scale.ranking import with_rank
from duewatch.scale.skew import find_heavy_keys, apply_with_single_shuffle


def _sum_of_valid_lines() -> Column:
    return zero_if_null(F.sum(F.when(F.col("line_count") >= 0, F.col("line_count"))))


def aggregate_partner_months(
    deliveries: DataFrame, registry: DataFrame, run_date: date
) -> DataFrame:
    """Count distinct files, delivery days and lines per registered partner and month, up to the run date.

    `coverage` is the share of month-to-date weekdays that have a file, and `lines_ratio` is the ratio of
    total lines to those of the previous calendar month.
    """
    files = deliveries.filter(
        F.col("partner_id").isNotNull() & (F.col("file_date") <= F.lit(run_date))
    )
    monthly = apply_with_single_shuffle(
        files,
        "partner_id",
        find_heavy_keys("partner_id", deliveries),
        _aggregate_monthly_totals,
    )
    weekdays = count_business_days(
        "month_start", F.least(F.last_day("month_start"), F.lit(run_date))
    )
    return only_listed(monthly, registry).select(
        "partner_id",
        "month_start",
        "file_count",
        "delivery_days",
        F.try_divide("delivery_days", weekdays).alias("coverage"),
        "total_lines",
        F.try_divide("total_lines", "previous_lines").alias("lines_ratio"),
    )


def _aggregate_monthly_totals(files: DataFrame) -> DataFrame:
    weekday_bit = F.when(
        is_business_day("file_date"), single_bit(F.dayofmonth("file_date"))
    ).otherwise(0)
    monthly = (
        files.distinct()
        .groupBy("partner_id", start_of_month("file_date").alias("month_start"))
        .agg(
            F.count("*").alias("file_count"),
            F.bit_count(F.bit_or(weekday_bit)).alias("delivery_days"),
            _sum_of_valid_lines().alias("total_lines"),
        )
    )
    month_window = Window.partitionBy("partner_id").orderBy("month_start")
    is_consecutive = F.lag("month_start").over(month_window) == F.add_months(
        "month_start", -1
    )
    return monthly.withColumn(
        "previous_lines",
        F.when(is_consecutive, F.lag("total_lines").over(month_window)),
    )


def rollup_by_owner_and_month(deliveries: DataFrame, registry: DataFrame) -> DataFrame:
    """Cube the row, partner and line counts of registered partners by owner and month."""
    monthly = deliveries.groupBy(
        "partner_id", start_of_month("file_date").alias("month_start")
    ).agg(F.count("*").alias("row_count"), F.sum("line_count").alias("total_lines"))
    owners = deduplicate_registry(registry, "owner_name").withColumn(
        "owner_name", normalize_name("owner_name")
    )
    # Each partner has one owner, so counting it only in its first month gives exact distinct counts
    # across months without reshuffling the partner ids for each grain.
    month_no = F.row_number().over(
        Window.partitionBy("partner_id").orderBy("month_start")
    )
    with_owner = monthly.join(owners, "partner_id").withColumn(
        "is_first_month", month_no == 1
    )

    by_owner = F.grouping("owner_name") == 0
    by_month = F.grouping("month_start") == 0
    grain = first_matching_label(
        {"owner_month": by_owner & by_month, "owner": by_owner, "month": by_month},
        "total",
    )
    cube = with_owner.cube("owner_name", "month_start").agg(
        grain.alias("grain"),
        F.sum("row_count").alias("row_count"),
        F.when(by_month, F.count("*"))
        .otherwise(F.count_if("is_first_month"))
        .alias("partners"),
        zero_if_null(F.sum("total_lines")).alias("total_lines"),
    )
    return cube.select(
        "grain", "owner_name", "month_start", "row_count", "partners", "total_lines"
    )


def detect_volume_anomalies(
    deliveries: DataFrame, history: int = 20, min_history: int = 10, factor: int = 4
) -> DataFrame:
    """Return the weekdays on which a partner's line count was more than `factor` times below or above its baseline.

    The baseline is the exact median of the previous `history` weekdays with files, and requires at least
    `min_history` such days.
    """
    is_valid = (
        F.col("partner_id").isNotNull()
        & is_business_day("file_date")
        & (F.col("line_count") >= 0)
    )
    heavy = find_heavy_keys("partner_id", deliveries)
    daily = apply_with_single_shuffle(
        deliveries.filter(is_valid),
        "partner_id",
        heavy,
        partial(_daily_totals_with_history, history),
    )
    lines = F.col("day_lines")
    baseline = F.col("baseline")
    # The median lies between the min and max, so this prefilter rules out most days without sorting.
    is_candidate = (lines * factor < F.array_max("recent")) | (
        lines > F.array_min("recent") * factor
    )
    candidates = daily.filter((F.size("recent") >= min_history) & is_candidate).select(
        "partner_id",
        "file_date",
        "day_lines",
        _median(F.col("recent")).alias("baseline"),
    )
    direction = first_matching_label(
        {"low": lines * factor < baseline, "high": lines > baseline * factor}
    )
    return candidates.withColumn("direction", direction).filter(
        F.col("direction").isNotNull() & (baseline > 0)
    )


def _daily_totals_with_history(history: int, files: DataFrame) -> DataFrame:
    """Sum lines per partner and day, collecting the totals of the previous `history` delivery days in `recent`."""
    daily = (
        files.distinct()
        .groupBy("partner_id", "file_date")
        .agg(F.sum("line_count").alias("day_lines"))
    )
    history_window = (
        Window.partitionBy("partner_id").orderBy("file_date").rowsBetween(-history, -1)
    )
    return daily.withColumn("recent", F.collect_list("day_lines").over(history_window))


def _median(values: Column) -> Column:
    sorted_values = F.sort_array(values)
    size = F.size(values)
    return (
        F.get(sorted_values, F.shiftright(size - 1, 1))
        + F.get(sorted_values, F.shiftright(size, 1))
    ) / 2


def estimate_missing_lines(
    deliveries: DataFrame, late: DataFrame, params: RunParams, weeks: int = 4
) -> DataFrame:
    """Rank late partners by missing lines, estimated from their average over the `weeks` up to their last file."""
    files = deliveries.filter(F.col("file_date") < F.lit(params.cutoff)).dropna(
        subset=["partner_id"]
    )
    late_files = salted_join(
        files, late, "partner_id", "inner", find_heavy_keys("partner_id", files)
    )
    recent_files = late_files.filter(
        F.datediff("last_file_date", "file_date") < 7 * weeks
    ).distinct()
    partners = (
        recent_files.groupBy("partner_id", "last_file_date")
        .agg(_sum_of_valid_lines().alias("recent_lines"))
        .withColumn(
            "missed_days", count_weekdays_after("last_file_date", params.run_date)
        )
    )
    numerator = F.col("recent_lines").cast("decimal(20,0)") * F.col("missed_days")
    estimates = partners.withColumn(
        "missing_lines", F.call_function("div", numerator, F.lit(5 * weeks))
    )
    return with_rank(
        estimates,
        "impact_rank",
        by=["missing_lines"],
        descending=True,
        spread_by=["partner_id"],
    )
