"""Reports for account owners, analysts and management."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duewatch.operators import lateness, scorecards, volumes
from duewatch.params import DEFAULT_RUN, RunParams
from duewatch.sources.tables import Tables


def owner_scorecard(
    spark: SparkSession, data_dir: str, params: RunParams = DEFAULT_RUN
) -> DataFrame:
    """Rank account owners by the share of their partners that are late."""
    return scorecards.rank_owners(
        _get_partner_status(Tables(spark, data_dir, params), params)
    )


def internal_contact_digest(
    spark: SparkSession, data_dir: str, params: RunParams = DEFAULT_RUN, worst: int = 10
) -> DataFrame:
    """Summarize late partners in one row per analyst, listing the most overdue."""
    return scorecards.build_analyst_digests(
        _get_partner_status(Tables(spark, data_dir, params), params), worst
    )


def partner_monthly_scorecard(
    spark: SparkSession, data_dir: str, params: RunParams = DEFAULT_RUN
) -> DataFrame:
    """Aggregate file counts, covered weekdays and line counts by partner and month."""
    tables = Tables(spark, data_dir, params)
    return volumes.aggregate_partner_months(
        tables.deliveries, tables.registry, params.run_date
    )


def delivery_volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up file, partner and line counts by owner and month, with all subtotals."""
    tables = Tables(spark, data_dir)
    return volumes.rollup_by_owner_and_month(tables.deliveries, tables.registry)


def volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a partner's line count was far above or below its baseline."""
    return volumes.detect_volume_anomalies(Tables(spark, data_dir).deliveries)


def missing_volume_estimate(
    spark: SparkSession, data_dir: str, params: RunParams = DEFAULT_RUN
) -> DataFrame:
    """Estimate each late partner's missing line count, and rank the partners by it."""
    tables = Tables(spark, data_dir, params)
    deliveries = tables.deliveries
    late_partners = lateness.find_late_partners(
        deliveries, tables.registry, tables.excused, params
    )
    return volumes.estimate_missing_lines(deliveries, late_partners, params)


def _get_partner_status(tables: Tables, params: RunParams) -> DataFrame:
    return scorecards.get_partner_status(
        tables.registry, tables.deliveries, tables.excused, params
    )
