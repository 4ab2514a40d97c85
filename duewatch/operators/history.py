"""Historical SLA compliance, derived from the spans between a partner's consecutive file dates.

Deliveries are aggregated across a partner's tax ids. Windows run over its distinct dates, never its raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duewatch.functions.business_days import (
    add_weekdays,
    count_business_days,
    is_business_day,
    subtract_weekdays,
    count_weekdays_after,
    count_weekdays_between,
)
from duewatch.functions.columns import first_matching_label, is_true, zero_if_null
from duewatch.operators.lateness import is_overdue
from duewatch.operators.partners import only_listed, filter_monitored
from duewatch.params import RunParams, cutoff_date
from duewatch.scale.day_sets import DayBitmapRange, build_day_spans
from duewatch.sources.small_frames import create_calendar_df


def delivery_spans(deliveries: DataFrame, end_date: date) -> DataFrame:
    """Return each partner's distinct file dates through `end_date`, with `next_file_date` (null for the latest)."""
    deliveries_to_date = deliveries.filter(F.col("file_date") <= F.lit(end_date))
    return build_day_spans(
        deliveries_to_date, "partner_id", "file_date", "next_file_date"
    )


def find_late_episodes(
    deliveries: DataFrame, registry: DataFrame, params: RunParams
) -> DataFrame:
    """Return each period of consecutive weekdays when a registered partner was late, with the preceding file date."""
    span_end = F.coalesce("next_file_date", F.lit(params.run_date + timedelta(days=1)))
    late_days = count_weekdays_between("file_date", span_end) - params.sla_days
    spans = only_listed(delivery_spans(deliveries, params.run_date), registry)
    return spans.filter(late_days > 0).select(
        "partner_id",
        F.col("file_date").alias("last_file_date"),
        add_weekdays("file_date", params.sla_days + 1).alias("first_late_day"),
        subtract_weekdays(span_end, 1).alias("last_late_day"),
        late_days.alias("late_days"),
        F.col("next_file_date").alias("resumed_on"),
    )


def compute_daily_compliance(
    deliveries: DataFrame,
    registry: DataFrame,
    exemptions: DataFrame,
    params: RunParams,
    start_date: date,
) -> DataFrame:
    """Count, per weekday from `start_date`, the partners that had a file by then, delivered that day and were late."""
    spans = filter_monitored(
        delivery_spans(deliveries, params.run_date), registry, exemptions
    )
    first_day = F.greatest("file_date", F.lit(start_date))
    last_day = F.coalesce(F.date_sub("next_file_date", 1), F.lit(params.run_date))
    # Pre-aggregate partners with identical spans before exploding the spans into days.
    span_counts = (
        spans.filter(first_day <= last_day)
        .groupBy("file_date", "next_file_date")
        .count()
    )
    span_days = span_counts.withColumn(
        "report_date", F.explode(F.sequence(first_day, last_day))
    )
    calendar = create_calendar_df(
        deliveries.sparkSession, start_date, params.run_date, "report_date"
    )

    partner_count = F.col("count")
    is_late = is_overdue(subtract_weekdays("report_date", params.sla_days), "file_date")
    return (
        span_days.unionByName(calendar, allowMissingColumns=True)
        .filter(is_business_day("report_date"))
        .groupBy("report_date")
        .agg(
            zero_if_null(F.sum(partner_count)).alias("monitored"),
            zero_if_null(
                F.sum(F.when(F.col("file_date") == F.col("report_date"), partner_count))
            ).alias("delivered"),
            zero_if_null(F.sum(F.when(is_late, partner_count))).alias("late_count"),
        )
        .withColumn("late_share", F.try_divide("late_count", "monitored"))
    )


def find_status_changes(
    deliveries: DataFrame,
    registry: DataFrame,
    exemptions: DataFrame,
    params: RunParams,
    previous_date: date,
) -> DataFrame:
    """Return the monitored partners that were late on `previous_date` or the run date, with their `status_change`."""
    file_date = F.col("file_date")
    partners = deliveries.groupBy("partner_id").agg(
        F.max(F.when(file_date <= F.lit(previous_date), file_date)).alias(
            "previous_file_date"
        ),
        F.max(F.when(file_date <= F.lit(params.run_date), file_date)).alias(
            "last_file_date"
        ),
    )
    was_late = is_overdue(
        cutoff_date(previous_date, params.sla_days), "previous_file_date"
    )
    is_late = is_overdue(params.cutoff)
    status_change = first_matching_label(
        {"still_late": was_late & is_late, "recovered": was_late}, "newly_late"
    )
    classified = partners.filter(was_late | is_late).withColumn(
        "status_change", status_change
    )
    return filter_monitored(classified, registry, exemptions)


def find_uncovered_days(
    deliveries: DataFrame,
    registry: DataFrame,
    exemptions: DataFrame,
    holidays: Sequence[date],
    start_date: date,
    run_date: date,
) -> DataFrame:
    """Return each monitored partner's expected business days that have no matching file date or invoice date.

    Data is expected from the later of the partner's first file date and `start_date` through the day before the run.
    `gap_start` is the first date in each sequence of consecutive missing business days.
    """
    last_day = run_date - timedelta(days=1)
    bitmap_range = DayBitmapRange(start_date, last_day)
    partners = deliveries.groupBy("partner_id").agg(
        F.greatest(F.min("file_date"), F.lit(start_date)).alias("first_day"),
        F.count("file_date").alias("dated_files"),
        bitmap_range.collect(["file_date", "invoice_date"]).alias("covered"),
    )
    eligible_partners = partners.filter(
        (F.col("dated_files") > 0) & (F.col("first_day") <= F.lit(last_day))
    )
    missing_days = (
        filter_monitored(eligible_partners, registry, exemptions)
        .withColumn("missing_date", F.explode(F.sequence("first_day", F.lit(last_day))))
        .filter(
            ~bitmap_range.contains("covered", "missing_date")
            & is_business_day("missing_date", holidays)
        )
        .select("partner_id", "missing_date")
    )
    partner_window = Window.partitionBy("partner_id").orderBy("missing_date")
    is_consecutive = count_business_days("previous", "missing_date", holidays) == 2
    gap_start = F.max(F.when(~is_true(is_consecutive), F.col("missing_date"))).over(
        partner_window
    )
    with_previous = missing_days.withColumn(
        "previous", F.lag("missing_date").over(partner_window)
    )
    return with_previous.select(*missing_days.columns, gap_start.alias("gap_start"))


def propose_sla_limits(
    deliveries: DataFrame,
    registry: DataFrame,
    params: RunParams,
    min_gaps: int = 10,
    percentile: int = 90,
) -> DataFrame:
    """Propose an SLA limit for each registered partner that its usual gap between files would not breach.

    A gap is the number of weekdays between consecutive file dates. `usual_gap` is the exact `percentile` of those gaps.
    """
    spans = only_listed(delivery_spans(deliveries, params.run_date), registry)
    gap_length = count_weekdays_between("file_date", "next_file_date").alias("gap")
    histogram = (
        spans.dropna(subset=["next_file_date"])
        .groupBy("partner_id", gap_length)
        .count()
    )

    partner_window = Window.partitionBy("partner_id")
    reaches_percentile = (
        F.sum("count").over(partner_window.orderBy("gap")) * 100
        >= F.sum("count").over(partner_window) * percentile
    )
    proposals = (
        histogram.withColumn("is_reached", reaches_percentile)
        .withColumn(
            "usual_gap",
            F.min(F.when(F.col("is_reached"), F.col("gap"))).over(partner_window),
        )
        .withColumn(
            "proposed_days", F.greatest(F.col("usual_gap") + 1, F.lit(params.sla_days))
        )
    )

    def count_gaps_at_least(min_days: Column | int) -> Column:
        return F.sum(
            F.when(F.col("gap") >= min_days, F.col("count")).otherwise(0)
        ).cast("int")

    gap_stats = proposals.groupBy("partner_id").agg(
        count_gaps_at_least(0).alias("gap_count"),
        F.max("usual_gap").alias("usual_gap"),
        F.max("proposed_days").alias("proposed_days"),
        count_gaps_at_least(params.sla_days).alias("over_standard"),
        count_gaps_at_least(F.col("proposed_days")).alias("over_proposed"),
    )
    return gap_stats.filter(F.col("gap_count") >= min_gaps)


def estimate_gap_survival(deliveries: DataFrame, run_date: date) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve of gaps between files, in weekdays; open gaps are right-censored."""
    gap_length = count_weekdays_after(
        "file_date", F.coalesce("next_file_date", F.lit(run_date))
    ).alias("silent_days")
    histogram = (
        delivery_spans(deliveries, run_date)
        .groupBy(gap_length)
        .agg(F.count("*").alias("silences"), F.count("next_file_date").alias("ended"))
        .filter(F.col("silent_days") > 0)
    )
    # There is one row per gap length in days, so both unpartitioned windows stay small at any data volume.
    at_risk = F.sum("silences").over(Window.orderBy(F.desc("silent_days")))
    survival_probability = F.product(1 - F.col("ended") / F.col("at_risk")).over(
        Window.orderBy("silent_days")
    )
    curve = histogram.withColumn("at_risk", at_risk).filter(F.col("ended") > 0)
    return curve.select(
        "silent_days", "at_risk", "ended", survival_probability.alias("still_silent")
    )
