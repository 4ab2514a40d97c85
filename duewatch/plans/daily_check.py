"""The daily SLA check for late partners, and the diagnostic views that explain its results."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from duewatch.functions.columns import zero_if_null
from duewatch.operators import freshness, lateness, partners, runs
from duewatch.operators.freshness import branch_freshness
from duewatch.params import DEFAULT_RUN, RunParams
from duewatch.scale.skew import find_heavy_keys
from duewatch.sources.export_lines import parse_valid_deliveries
from duewatch.sources.small_frames import collect_distinct_dates
from duewatch.sources.tables import Tables

_UNIT_KEYS = ("registry_pos", "partner_id", "tax_id")


def late_partners(
    spark: SparkSession, data_dir: str, params: RunParams = DEFAULT_RUN
) -> DataFrame:
    """List the registry rows and branches that are late on the run date, with their delay in business days."""
    units = _check_unit_lateness(Tables(spark, data_dir, params), params)
    return units.filter("is_late").select(
        *_UNIT_KEYS, "partner_name", "last_file_date", "days_late"
    )


def late_partners_from_csv(
    spark: SparkSession, data_dir: str, params: RunParams = DEFAULT_RUN
) -> DataFrame:
    """Run the daily check on the valid lines of the CSV exports, for use when there is no delivery table."""
    tables = Tables(spark, data_dir, params)
    branches = branch_freshness(parse_valid_deliveries(tables.export_lines))
    late = lateness.check_units(
        tables.registry, branches, tables.exemptions, params
    ).filter("is_late")
    return late.select(
        *_UNIT_KEYS,
        "last_file_date",
        zero_if_null("total_lines").alias("total_lines"),
        "days_late",
    )


def holiday_aware_late_partners(
    spark: SparkSession, data_dir: str, params: RunParams = DEFAULT_RUN
) -> DataFrame:
    """Run the daily check without counting holidays as business days."""
    tables = Tables(spark, data_dir, params)
    units = _check_unit_lateness(
        tables, params, collect_distinct_dates(tables.holidays, "holiday_date")
    )
    return units.filter("is_late").select(
        *_UNIT_KEYS, "last_file_date", "cutoff", "days_late"
    )


def sla_summary(
    spark: SparkSession, data_dir: str, params: RunParams = DEFAULT_RUN
) -> DataFrame:
    """Count the check results by status, including delays still classified as on time. Writes no output."""
    return lateness.summarize_check(
        _check_unit_lateness(Tables(spark, data_dir, params), params), params
    )


def dormant_branch_notices(
    spark: SparkSession, data_dir: str, params: RunParams = DEFAULT_RUN
) -> DataFrame:
    """List the notices due for an old or mistyped tax id while the partner delivers under another."""
    tables = Tables(spark, data_dir, params)
    late = _check_unit_lateness(tables, params).filter("is_late")
    return lateness.find_dormant_branches(
        late, branch_freshness(tables.deliveries), params
    )


def latest_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest dates and total lines of each registered branch, ranked stalest first."""
    tables = Tables(spark, data_dir)
    return freshness.rank_by_staleness(
        branch_freshness(tables.deliveries), tables.registry
    )


def consolidated_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every registry row with its branches' latest dates, including partners that never delivered."""
    tables = Tables(spark, data_dir)
    return freshness.format_freshness_report(
        tables.registry, branch_freshness(tables.deliveries)
    )


def never_delivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the registry rows that pass the check only because they have no dated file to evaluate."""
    tables = Tables(spark, data_dir)
    return freshness.find_partners_without_dated_file(
        tables.registry, tables.deliveries
    )


def registered_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deliveries included in the check: those whose sender is in the registry."""
    tables = Tables(spark, data_dir)
    deliveries = tables.deliveries
    return partners.only_listed(
        deliveries, tables.registry, find_heavy_keys("partner_id", deliveries)
    )


def unregistered_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deliveries excluded from the check: those with a missing or unregistered sender."""
    tables = Tables(spark, data_dir)
    deliveries = tables.deliveries
    return partners.without_listed(
        deliveries, tables.registry, find_heavy_keys("partner_id", deliveries)
    )


def exempt_past_cutoff(
    spark: SparkSession, data_dir: str, params: RunParams = DEFAULT_RUN
) -> DataFrame:
    """List the overdue branches that are covered by an exemption, with the exemption reasons."""
    tables = Tables(spark, data_dir, params)
    branches = branch_freshness(tables.deliveries)
    return lateness.find_excused_overdue_branches(
        branches, tables.registry, tables.exemptions, params
    )


def skipped_past_cutoff(
    spark: SparkSession, data_dir: str, params: RunParams = DEFAULT_RUN
) -> DataFrame:
    """List the branches whose notices are suppressed only by the run date's skip list, with the skip reasons."""
    tables = Tables(spark, data_dir, params)
    skips = partners.without_listed(
        partners.get_skips_for_date(tables.skips, params.run_date), tables.exemptions
    )
    return lateness.find_excused_overdue_branches(
        branch_freshness(tables.deliveries), tables.registry, skips, params
    )


def agreed_sla_breaches(
    spark: SparkSession, data_dir: str, params: RunParams = DEFAULT_RUN
) -> DataFrame:
    """Check the exempt partners that have a custom SLA limit against that limit."""
    tables = Tables(spark, data_dir, params)
    return lateness.check_agreed_limits(
        tables.exemptions, tables.registry, tables.deliveries, params.run_date
    )


def stale_content_partners(
    spark: SparkSession, data_dir: str, params: RunParams = DEFAULT_RUN
) -> DataFrame:
    """Find the partners that pass the check with recent files that contain stale invoices."""
    tables = Tables(spark, data_dir, params)
    return lateness.find_stale_content(
        tables.deliveries, tables.registry, tables.excused, params
    )


def lateness_rule_comparison(
    spark: SparkSession, data_dir: str, params: RunParams = DEFAULT_RUN
) -> DataFrame:
    """Evaluate every registered branch under the business-day, calendar and setup rules, and flag agreement."""
    tables = Tables(spark, data_dir, params)
    return lateness.compare_rules(
        branch_freshness(tables.deliveries), tables.registry, params
    )


def sla_sensitivity(
    spark: SparkSession,
    data_dir: str,
    params: RunParams = DEFAULT_RUN,
    longest_limit: int = 15,
) -> DataFrame:
    """Count the notices and late partners the run would produce for each SLA limit up to `longest_limit`."""
    tables = Tables(spark, data_dir, params)
    branches = branch_freshness(tables.deliveries)
    return lateness.count_late_by_limit(
        tables.registry, branches, tables.excused, params.run_date, longest_limit
    )


def run_parameter_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the settings of every scheduled run, and return its cutoff date and banner text."""
    return runs.validate_run_settings(Tables(spark, data_dir).runs)


def _check_unit_lateness(
    tables: Tables, params: RunParams, holidays: Sequence[date] = ()
) -> DataFrame:
    branches = branch_freshness(tables.deliveries)
    return lateness.check_units(
        tables.registry, branches, tables.exemptions, params, holidays=holidays
    )
