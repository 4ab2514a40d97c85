"""Approximate aggregations and machine learning models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from duewatch.models.cadence import cluster_cadences
from duewatch.models.file_size import forecast_file_sizes
from duewatch.models.late_risk import score_late_risk
from duewatch.operators import sketches
from duewatch.params import DEFAULT_RUN, HISTORY_START, RunParams
from duewatch.sources.tables import Tables


def approx_active_partners(
    spark: SparkSession,
    data_dir: str,
    params: RunParams = DEFAULT_RUN,
    since: date = HISTORY_START,
) -> DataFrame:
    """Estimate distinct senders per day and over trailing one-week and four-week windows."""
    return sketches.estimate_active_senders(
        Tables(spark, data_dir, params).deliveries, since, params.run_date
    )


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly median and tail quantiles of load delay and file size."""
    return sketches.estimate_monthly_quantiles(Tables(spark, data_dir).deliveries)


def approx_top_recipients(
    spark: SparkSession, data_dir: str, share: float = 0.005
) -> DataFrame:
    """Estimate which mailboxes receive the most notices (heavy hitters), and their notice counts."""
    return sketches.find_heavy_hitter_mailboxes(Tables(spark, data_dir).notices, share)


def late_risk_model(
    spark: SparkSession,
    data_dir: str,
    as_of: date = date(2026, 6, 15),
    sla_days: int = DEFAULT_RUN.sla_days,
    habit_weekdays: int = 60,
) -> DataFrame:
    """Score each active partner's risk of becoming late in the 16 days from `as_of`, with the actual outcome.

    The model is trained on all partners across all earlier weeks in the table.

    Args:
        habit_weekdays: the lookback window for a partner's features at each snapshot date, from 5 to 62 weekdays.
    """
    return score_late_risk(
        Tables(spark, data_dir).deliveries, as_of, sla_days, habit_weekdays
    )


def line_count_forecast(
    spark: SparkSession, data_dir: str, as_of: date = date(2026, 7, 1)
) -> DataFrame:
    """Forecast each active partner's file size for the 14 days from `as_of`, alongside the actual sizes."""
    return forecast_file_sizes(Tables(spark, data_dir).deliveries, as_of)


def delivery_cadence_clusters(
    spark: SparkSession, data_dir: str, params: RunParams = DEFAULT_RUN
) -> DataFrame:
    """Cluster partners by day-of-week delivery pattern, to identify those a daily SLA does not suit."""
    return cluster_cadences(Tables(spark, data_dir, params).deliveries, params.run_date)
