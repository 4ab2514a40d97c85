"""Filtering and validation of scheduled runs and the settings they were started with."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duewatch.functions.business_days import subtract_weekdays
from duewatch.functions.clock import format_date, format_timestamp
from duewatch.functions.columns import first_matching_label, is_true, isin_integers
from duewatch.params import MAX_SLA_DAYS, REAL_RUN, SEND_MODES, SIMULATED_RUN, TEST_MODE


def filter_by_run_ids(df: DataFrame, run_ids: Sequence[int]) -> DataFrame:
    """Return the rows for the given run ids, or all rows if `run_ids` is empty."""
    return df.filter(isin_integers("run_id", run_ids)) if run_ids else df


def run_mode() -> Column:
    """Return the dispatch mode of an `sla_runs` row, as written to audit records."""
    return F.when(F.col("simulate"), SIMULATED_RUN).otherwise(REAL_RUN)


def run_cutoff() -> Column:
    """Return the cutoff date of an `sla_runs` row, or null if its SLA limit is invalid."""
    sla_days = F.col("sla_days")
    return F.when(
        sla_days.between(0, MAX_SLA_DAYS), subtract_weekdays("run_date", sla_days)
    )


def validate_run_settings(runs: DataFrame) -> DataFrame:
    """Return each scheduled run's first validation error (or "ok"), cutoff date and banner text."""
    error_conditions = {
        "bad_mode": ~is_true(F.col("send_mode").isin(*SEND_MODES)),
        "bad_limit": F.col("cutoff").isNull(),
        "no_test_address": (F.col("send_mode") == TEST_MODE)
        & F.col("test_email").isNull(),
    }
    return runs.withColumn("cutoff", run_cutoff()).select(
        "run_id",
        first_matching_label(error_conditions, "ok").alias("verdict"),
        "cutoff",
        format_date("cutoff").alias("cutoff_text"),
        F.date_format("run_date", "EEEE").alias("weekday_name"),
        format_timestamp("started_at").alias("started_text"),
    )
