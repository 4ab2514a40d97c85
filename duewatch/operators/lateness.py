"""SLA rules for detecting late deliveries.

The daily check uses business days. Two simpler calendar-day rules serve as sanity checks for a
newly created or reloaded delivery table.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duewatch.functions.business_days import (
    days_late,
    subtract_weekdays,
    count_weekdays_after,
    count_weekdays_between,
)
from duewatch.functions.columns import (
    ColumnLike,
    as_column,
    first_matching_label,
    zero_if_null,
)
from duewatch.operators.freshness import (
    BRANCH_KEYS,
    partner_freshness,
    join_registry_freshness,
)
from duewatch.operators.partners import (
    with_match_flag,
    only_listed,
    filter_monitored,
    get_skips_for_date,
    without_listed,
)
from duewatch.params import MAX_SLA_DAYS, RunParams, cutoff_date
from duewatch.scale.skew import find_heavy_keys

CALENDAR_LIMIT_DAYS = 3
ON_TIME = "on_time"
LATE = "late"
NEITHER = "neither"

# Display labels for the calendar rule's statuses, used when checking a new delivery table.
ON_TIME_TEXT, LATE_TEXT = "Em dia", "Atrasado"


def is_overdue(cutoff: ColumnLike, file_date_col: str = "last_file_date") -> Column:
    """Return whether the file date is before the business-day cutoff. Null dates are never overdue."""
    return F.col(file_date_col).isNotNull() & (F.col(file_date_col) < as_column(cutoff))


def calendar_rule(
    file_date_col: str,
    run_date: date,
    on_time_label: str = ON_TIME,
    late_label: str = LATE,
) -> Column:
    """Classify a file as on time if it is at most three calendar days old. Older or null dates are late."""
    return F.when(
        F.datediff(F.lit(run_date), file_date_col) <= CALENDAR_LIMIT_DAYS, on_time_label
    ).otherwise(late_label)


def setup_rule(file_date_col: str, run_date: date) -> Column:
    """Classify a file as on time if under three calendar days old, late if over, and `NEITHER` otherwise."""
    age_days = F.datediff(F.lit(run_date), file_date_col)
    return first_matching_label(
        {ON_TIME: age_days < CALENDAR_LIMIT_DAYS, LATE: age_days > CALENDAR_LIMIT_DAYS},
        NEITHER,
    )


def check_units(
    registry: DataFrame,
    freshness: DataFrame,
    exemptions: DataFrame,
    params: RunParams,
    skips: DataFrame | None = None,
    holidays: Sequence[date] = (),
) -> DataFrame:
    """Run the daily check, returning each unit (a registry row and branch pair) with `is_late` and `days_late`.

    A unit is late if its latest file is older than the cutoff, unless its partner is exempt or is skipped
    in this run through `skips` or `params.skip_ids`. Partners with no deliveries are not late.
    """
    cutoff = cutoff_date(params.run_date, params.sla_days, holidays)
    excused_ids = exemptions.select("partner_id")
    if skips is not None:
        excused_ids = excused_ids.union(
            get_skips_for_date(skips, params.run_date).select("partner_id")
        )
    heavy_keys = find_heavy_keys("partner_id", registry)
    units = with_match_flag(
        join_registry_freshness(registry, freshness, heavy_keys),
        excused_ids,
        "is_excused",
        heavy=heavy_keys,
    )
    is_late = (
        is_overdue(cutoff)
        & ~F.col("is_excused")
        & ~F.col("partner_id").isin(list(params.skip_ids))
    )
    age_days = days_late("last_file_date", params.run_date, holidays)
    return units.withColumns(
        {"cutoff": F.lit(cutoff), "is_late": is_late, "days_late": age_days}
    ).drop("is_excused")


def summarize_check(units: DataFrame, params: RunParams) -> DataFrame:
    """Return one row of unit counts, including units that are on time only because they are excused or undated."""
    counts = units.agg(
        F.count("*").alias("monitored"),
        F.count_if(~F.col("is_late")).alias("on_time"),
        F.count_if("is_late").alias("late_count"),
        F.count_if(is_overdue("cutoff") & ~F.col("is_late")).alias(
            "excused_past_cutoff"
        ),
        F.count_if(F.col("last_file_date").isNull()).alias("without_dated_file"),
    )
    return counts.select(
        F.lit(params.run_date).alias("run_date"),
        F.lit(params.cutoff).alias("cutoff"),
        "*",
    )


def find_dormant_branches(
    late_units: DataFrame, freshness: DataFrame, params: RunParams
) -> DataFrame:
    """Return late units whose partner is on time under another tax id, with its most recently active branch."""
    on_time = freshness.filter(F.col("last_file_date") >= F.lit(params.cutoff))
    latest_branches = on_time.groupBy("partner_id").agg(
        F.max(F.struct("last_file_date", "tax_id")).alias("active")
    )
    return late_units.join(latest_branches, "partner_id").select(
        "registry_pos",
        *BRANCH_KEYS,
        "last_file_date",
        F.col("active.tax_id").alias("active_tax_id"),
        F.col("active.last_file_date").alias("active_file_date"),
    )


def find_late_partners(
    deliveries: DataFrame, registry: DataFrame, exemptions: DataFrame, params: RunParams
) -> DataFrame:
    """Return monitored partners whose latest file across all their tax ids is older than the cutoff."""
    overdue = partner_freshness(deliveries).filter(is_overdue(params.cutoff))
    return filter_monitored(
        overdue.select("partner_id", "last_file_date"), registry, exemptions
    )


def find_excused_overdue_branches(
    freshness: DataFrame, registry: DataFrame, exclusions: DataFrame, params: RunParams
) -> DataFrame:
    """Return the overdue branches of registered partners in `exclusions`, with the exclusion reasons."""
    reasons = exclusions.groupBy("partner_id").agg(
        F.sort_array(F.collect_set("reason")).alias("reasons")
    )
    excused_branches = only_listed(
        freshness.filter(is_overdue(params.cutoff)).join(reasons, "partner_id"),
        registry,
    )
    age_days = days_late("last_file_date", params.run_date).alias("days_late")
    return excused_branches.select(*BRANCH_KEYS, "last_file_date", age_days, "reasons")


def check_agreed_limits(
    exemptions: DataFrame, registry: DataFrame, deliveries: DataFrame, run_date: date
) -> DataFrame:
    """Check each exempt partner against its longest valid agreed SLA."""
    valid_exemptions = exemptions.filter(F.col("agreed_days").between(1, MAX_SLA_DAYS))
    slas = only_listed(
        valid_exemptions.groupBy("partner_id").agg(
            F.max("agreed_days").alias("agreed_days")
        ),
        registry,
    )
    partner_cutoffs = slas.join(
        partner_freshness(deliveries), "partner_id", "left"
    ).select(
        "partner_id",
        "agreed_days",
        subtract_weekdays(run_date, F.col("agreed_days")).alias("cutoff"),
        "last_file_date",
    )
    is_breached = is_overdue("cutoff")
    return partner_cutoffs.withColumns(
        {
            "breached": is_breached,
            "days_late": F.when(is_breached, days_late("last_file_date", run_date)),
        }
    )


def compare_rules(
    freshness: DataFrame, registry: DataFrame, params: RunParams
) -> DataFrame:
    """Return the status of every registered branch under each of the three rules, ignoring exemptions."""
    statuses = only_listed(freshness, registry).select(
        *BRANCH_KEYS,
        "last_file_date",
        F.when(is_overdue(params.cutoff), LATE)
        .otherwise(ON_TIME)
        .alias("business_rule"),
        calendar_rule("last_file_date", params.run_date).alias("calendar_rule"),
        setup_rule("last_file_date", params.run_date).alias("setup_rule"),
    )
    rules_agree = (F.col("business_rule") == F.col("calendar_rule")) & (
        F.col("calendar_rule") == F.col("setup_rule")
    )
    return statuses.withColumn("rules_agree", rules_agree)


def count_late_by_limit(
    registry: DataFrame,
    freshness: DataFrame,
    exemptions: DataFrame,
    run_date: date,
    max_sla_days: int,
) -> DataFrame:
    """Count the notices and late partners that each SLA from 0 to `max_sla_days` would produce.

    A branch with n weekdays between its latest file and the run date breaches every SLA from 0 to n days.
    """
    gap_days = F.least(
        count_weekdays_between("last_file_date", run_date), F.lit(max_sla_days)
    ).alias("silence")
    branch_counts = (
        freshness.filter(is_overdue(cutoff_date(run_date, 0)))
        .groupBy("partner_id", gap_days)
        .count()
    )
    registry_counts = registry.groupBy("partner_id").agg(
        F.count("*").alias("registry_rows")
    )
    late_counts = without_listed(branch_counts, exemptions).join(
        registry_counts, "partner_id"
    )
    breaches = late_counts.select(
        F.explode(F.sequence(F.lit(0), "silence")).alias("sla_days"),
        "partner_id",
        (F.col("count") * F.col("registry_rows")).alias("units"),
    )
    sla_range = registry.sparkSession.range(0, max_sla_days + 1, numPartitions=1)
    counts = (
        breaches.unionByName(
            sla_range.select(F.col("id").cast("int").alias("sla_days")),
            allowMissingColumns=True,
        )
        .groupBy("sla_days")
        .agg(
            zero_if_null(F.sum("units")).alias("notices"),
            F.count_distinct("partner_id").alias("late_partners"),
        )
    )
    cutoff = subtract_weekdays(run_date, F.col("sla_days")).alias("cutoff")
    return counts.select("sla_days", cutoff, "notices", "late_partners")


def find_stale_content(
    deliveries: DataFrame, registry: DataFrame, exemptions: DataFrame, params: RunParams
) -> DataFrame:
    """Return monitored partners whose files are on time but whose latest invoice lags by more than the SLA."""
    received = deliveries.filter(F.col("file_date") <= F.lit(params.run_date))
    lag_days = count_weekdays_after("last_invoice_date", "last_file_date").alias(
        "lag_days"
    )
    partners = partner_freshness(received).select(
        "partner_id", "last_file_date", "last_invoice_date", lag_days
    )
    stale_partners = partners.filter(
        ~is_overdue(params.cutoff) & (F.col("lag_days") > params.sla_days)
    )
    return filter_monitored(stale_partners, registry, exemptions)


def calendar_status(deliveries: DataFrame, run_date: date) -> DataFrame:
    """Return every delivery with its calendar-rule status label, oldest file first."""
    status = calendar_rule("file_date", run_date, ON_TIME_TEXT, LATE_TEXT).alias(
        "status"
    )
    statuses = deliveries.select(
        "partner_id", "invoice_date", "file_date", "line_count", status
    )
    # Use the partition id as a secondary sort key so that a skewed date can span several tasks.
    salted = statuses.withColumn("_source", F.spark_partition_id())
    return salted.orderBy(F.asc_nulls_last("file_date"), "_source").drop("_source")


def compute_load_control_totals(deliveries: DataFrame, run_date: date) -> DataFrame:
    """Return one row of control totals for a load, including row counts by `setup_rule` status."""
    status = setup_rule("file_date", run_date)
    return deliveries.agg(
        F.count("*").alias("row_count"),
        F.count_if(status == ON_TIME).alias("on_time_count"),
        F.count_if(status == LATE).alias("late_count"),
        zero_if_null(F.sum("line_count")).alias("total_lines"),
        F.count_if(F.col("tax_id").startswith("0")).alias("zero_led_tax_ids"),
    )
