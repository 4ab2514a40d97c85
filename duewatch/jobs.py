"""Registry of jobs by name, used by the CLI and by tools that run every job."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from duewatch.plans import (
    daily_check,
    daily_run,
    data_quality,
    dispatching,
    estimates,
    loading,
    notice_audits,
    reports,
    trends,
)
from duewatch.streaming import (
    csv_ingest,
    daily_arrivals,
    dispatch_status,
    file_versions,
    freshness,
    silence_alerts,
)

Job = Callable[..., DataFrame]

_MODULES = (
    daily_run,
    daily_check,
    dispatching,
    loading,
    data_quality,
    trends,
    reports,
    notice_audits,
    estimates,
    freshness,
    csv_ingest,
    file_versions,
    daily_arrivals,
    silence_alerts,
    dispatch_status,
)

# Every public function defined in these modules is registered as a job and must accept (spark, data_dir).
JOBS: dict[str, Job] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}


def get_job_description(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def get_equivalent_sql(job: Job) -> str | None:
    """Return the DuckDB SQL equivalent of the job with default parameters, or None for estimates and models."""
    sql_file = files(job.__module__.rpartition(".")[0]) / "sql" / f"{job.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
