"""Audits of past notices: validity, recipient routing, redundancy and partner response."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from duewatch.operators import follow_up, notices, replay, throttle
from duewatch.params import DEFAULT_RUN, RunParams, cutoff_date
from duewatch.sources.tables import Tables


def notice_response_time(
    spark: SparkSession, data_dir: str, params: RunParams = DEFAULT_RUN
) -> DataFrame:
    """Measure the time from each notice to the partner's next load."""
    tables = Tables(spark, data_dir, params)
    return follow_up.compute_response_times(
        tables.notices, tables.deliveries, params.sla_days
    )


def retroactive_fulfilment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many of the days requested in each notice were later backfilled."""
    tables = Tables(spark, data_dir)
    return follow_up.compute_fulfilment(tables.notices, tables.deliveries)


def unwarranted_notices(
    spark: SparkSession, data_dir: str, params: RunParams = DEFAULT_RUN
) -> DataFrame:
    """List the notices to partners that were exempt, skipped or on time, or whose files had landed but not loaded."""
    tables = Tables(spark, data_dir, params)
    return follow_up.find_unwarranted_notices(
        tables.notices,
        tables.deliveries,
        tables.exemptions,
        tables.skips,
        params.sla_days,
    )


def notice_escalation(
    spark: SparkSession, data_dir: str, min_days: int = 3
) -> DataFrame:
    """List the partners with at least `min_days` days of unanswered notices, for escalation to their owner."""
    tables = Tables(spark, data_dir)
    return follow_up.find_unresponsive_partners(
        tables.notices, tables.deliveries, tables.registry, min_days
    )


def outdated_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the notices that used stale addresses after the partner had reported a change."""
    tables = Tables(spark, data_dir)
    return follow_up.find_stale_address_notices(tables.notices, tables.edits)


def leaked_test_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the notices from test runs with a recipient other than the test address."""
    tables = Tables(spark, data_dir)
    return notices.find_misrouted_test_notices(tables.notices, tables.runs)


def notice_coverage(
    spark: SparkSession, data_dir: str, params: RunParams = DEFAULT_RUN
) -> DataFrame:
    """Compute the share of late partners that were notified, for each day with notices."""
    tables = Tables(spark, data_dir, params)
    return replay.compute_daily_coverage(
        tables.notices,
        tables.deliveries,
        tables.registry,
        tables.exemptions,
        tables.skips,
        params.sla_days,
    )


def notice_throttle(
    spark: SparkSession, data_dir: str, rest_hours: int = 72
) -> DataFrame:
    """Show which notices a per-partner cooldown of `rest_hours` would suppress."""
    return throttle.throttle_notices(Tables(spark, data_dir).notices, rest_hours)


def notice_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the registered contacts omitted from each notice, and the error in its stated delay."""
    tables = Tables(spark, data_dir)
    return follow_up.check_notice_accuracy(
        tables.notices, tables.deliveries, tables.registry
    )


def notice_effect(
    spark: SparkSession,
    data_dir: str,
    params: RunParams = DEFAULT_RUN,
    since: date = date(2026, 2, 2),
    resume_days: int = 3,
) -> DataFrame:
    """Compare how often equally late partners deliver within `resume_days` weekdays, with and without a notice.

    Covers `since` through the last day whose `resume_days` window has closed by the run date. Staff chose
    which partners to notify, so a difference may reflect selection bias and does not prove causation.
    """
    if resume_days < 1:
        raise ValueError(f"resume_days must be at least 1, got {resume_days}")
    tables = Tables(spark, data_dir, params)
    end_date = cutoff_date(params.run_date, resume_days)
    late_days = follow_up.find_late_partner_days(
        tables.deliveries,
        tables.registry,
        tables.exemptions,
        since,
        end_date,
        params.sla_days,
    )
    return follow_up.measure_notice_effect(
        late_days, tables.notices, tables.responses, resume_days
    )
