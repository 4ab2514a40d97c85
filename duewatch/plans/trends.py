"""SLA compliance trends over time."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from duewatch.operators import history, replay
from duewatch.operators.freshness import BRANCH_KEYS
from duewatch.operators.runs import filter_by_run_ids
from duewatch.params import DEFAULT_RUN, HISTORY_START, RunParams
from duewatch.sources.small_frames import collect_distinct_dates
from duewatch.sources.store import RunTable
from duewatch.sources.tables import Tables
from duewatch.sources.workspace import resolve_work_dir


def run_replay(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    run_ids: Sequence[int] = (),
) -> DataFrame:
    """Recompute the late branches of past runs from point-in-time data, and write them partitioned by run.

    Replays all runs with a valid SLA limit, optionally filtered by `run_ids`. Other runs' results are unchanged.
    """
    tables = Tables(spark, data_dir)
    runs = filter_by_run_ids(tables.runs, run_ids)
    replayable_runs = replay.get_replayable_runs(runs)
    late_branches = replay.replay_late_branches(
        replayable_runs,
        tables.deliveries,
        tables.registry,
        tables.exemptions,
        tables.skips,
    )
    output_table = RunTable(
        spark,
        f"{resolve_work_dir(spark, work_dir)}/late_lists",
        late_branches.schema,
        BRANCH_KEYS,
    )
    return output_table.replace(runs, late_branches)


def daily_compliance(
    spark: SparkSession,
    data_dir: str,
    params: RunParams = DEFAULT_RUN,
    since: date = HISTORY_START,
) -> DataFrame:
    """Count the monitored, delivering and late partners for each weekday."""
    tables = Tables(spark, data_dir, params)
    return history.compute_daily_compliance(
        tables.deliveries, tables.registry, tables.exemptions, params, since
    )


def late_status_changes(
    spark: SparkSession,
    data_dir: str,
    params: RunParams = DEFAULT_RUN,
    days_back: int = 7,
) -> DataFrame:
    """List the partners that are newly late, recovered or still late versus `days_back` days before the run date."""
    tables = Tables(spark, data_dir, params)
    baseline_date = params.run_date - timedelta(days=days_back)
    return history.find_status_changes(
        tables.deliveries, tables.registry, tables.exemptions, params, baseline_date
    )


def late_episodes(
    spark: SparkSession, data_dir: str, params: RunParams = DEFAULT_RUN
) -> DataFrame:
    """List every period in which a registered partner was late, and when its deliveries resumed."""
    tables = Tables(spark, data_dir, params)
    return history.find_late_episodes(tables.deliveries, tables.registry, params)


def missing_delivery_days(
    spark: SparkSession,
    data_dir: str,
    params: RunParams = DEFAULT_RUN,
    since: date = HISTORY_START,
) -> DataFrame:
    """List each partner's business days with no data, including gaps followed by later deliveries."""
    tables = Tables(spark, data_dir, params)
    holidays = collect_distinct_dates(tables.holidays, "holiday_date")
    return history.find_uncovered_days(
        tables.deliveries,
        tables.registry,
        tables.exemptions,
        holidays,
        since,
        params.run_date,
    )


def adaptive_sla_proposal(
    spark: SparkSession, data_dir: str, params: RunParams = DEFAULT_RUN
) -> DataFrame:
    """Propose an SLA limit for each partner from the 90th percentile of its gaps between deliveries."""
    tables = Tables(spark, data_dir, params)
    return history.propose_sla_limits(tables.deliveries, tables.registry, params)


def recovery_survival(
    spark: SparkSession, data_dir: str, params: RunParams = DEFAULT_RUN
) -> DataFrame:
    """Estimate the survival curve of delivery gaps in business days, to help choose the SLA limit."""
    return history.estimate_gap_survival(
        Tables(spark, data_dir, params).deliveries, params.run_date
    )
