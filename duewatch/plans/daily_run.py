"""The scheduled daily pipeline: check, compose, dispatch and audit."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.operators import audit, dispatch, lateness, notices, outbox
from duewatch.operators.freshness import branch_freshness
from duewatch.operators.partners import distinct_partner_ids
from duewatch.params import (
    DEFAULT_PRODUCTION_RUN,
    DEFAULT_REPORTED_RUN,
    DEFAULT_RUN,
    RunParams,
)
from duewatch.sources.json_files import JsonFiles, RunDocuments
from duewatch.sources.schemas import TEXT
from duewatch.sources.store import JSON_LINES, BatchTable
from duewatch.sources.tables import Tables
from duewatch.sources.webhook import Endpoint, resolve_endpoint
from duewatch.sources.workspace import resolve_work_dir

_MESSAGE_COLUMNS = ("to_addr", "cc_addr", "subject", "body", "importance")


def daily_sla_run(
    spark: SparkSession,
    data_dir: str,
    params: RunParams = DEFAULT_RUN,
    work_dir: str | None = None,
    use_skip_list: bool = False,
    endpoint: Endpoint | None = None,
    retry_failed: bool = False,
) -> DataFrame:
    """Run the check, compose, dispatch and audit steps for one date, and return the run summary.

    The job is idempotent: rerunning with the same `work_dir` resumes an interrupted run and leaves a completed
    one unchanged. A real run after a dry run sends exactly the notices composed in the dry run.
    Call `daily_run_report` with the same settings to get the report, the failures and the full audit document.

    Args:
        use_skip_list: also exclude the partners listed in `run_skips` for the run date.
        endpoint: the endpoint to post to, unused in a dry run. Defaults to `WEBHOOK_URL`.
        retry_failed: retry the failed notices of a completed run, and rewrite its log and audit record.

    Raises:
        ValueError: before any write, if a real run has no endpoint or `work_dir`, or if the run
            was started with different settings.
    """
    run = _DailyRun(spark, data_dir, params, work_dir)
    _, _, summary = run.finish(use_skip_list, endpoint, redo=retry_failed)
    return summary.drop("run_id", "executed_at", "total_payloads")


def daily_run_report(
    spark: SparkSession,
    data_dir: str,
    params: RunParams = DEFAULT_REPORTED_RUN,
    work_dir: str | None = None,
    use_skip_list: bool = False,
    endpoint: Endpoint | None = None,
    part: str = "report",
) -> DataFrame:
    """Run any remaining `daily_sla_run` steps, save the full audit document, and return a report on the run.

    Args:
        part: the output to return. 'report' has one row per notice in the saved document, flagged OK or ERRO.
            'failures' has the partner, subject and error of each failed notice. 'preview' is the first message.
    """
    if part not in ("report", "failures", "preview"):
        raise ValueError(
            f"part must be 'report', 'failures' or 'preview', got {part!r}"
        )
    run = _DailyRun(spark, data_dir, params, work_dir)
    composed, log, _ = run.finish(use_skip_list, endpoint, redo=False)
    run.document(composed, log, redo=False)
    if part == "failures":
        return dispatch.find_logged_failures(log).select(
            "partner_id", "subject", "error_text"
        )
    if part == "preview":
        return (
            composed.orderBy("registry_pos", "notice_id")
            .select(*_MESSAGE_COLUMNS)
            .limit(1)
        )
    return run.report()


def late_notices_run(
    spark: SparkSession,
    data_dir: str,
    params: RunParams = DEFAULT_RUN,
    work_dir: str | None = None,
) -> DataFrame:
    """Run only the check and compose steps, saving one notice per late unit, routed to the test address by default.

    Call `daily_sla_run` with the same settings and `work_dir` to dispatch these notices.
    """
    run = _DailyRun(spark, data_dir, params, work_dir)
    composed = run.compose(run.check(use_skip_list=False))
    meta_cols = (
        "meta.original_to",
        "meta.original_cc",
        "meta.send_mode",
        "meta.days_late",
    )
    return composed.select(
        "registry_pos", "meta.partner_id", "tax_id", *_MESSAGE_COLUMNS, *meta_cols
    )


def late_notices_production_run(
    spark: SparkSession,
    data_dir: str,
    params: RunParams = DEFAULT_PRODUCTION_RUN,
    work_dir: str | None = None,
) -> DataFrame:
    """Run the check and compose steps for the real contacts, applying the day's skip list, and save the notices.

    Call `daily_sla_run` with the same settings, `work_dir` and `use_skip_list` to dispatch them.
    """
    run = _DailyRun(spark, data_dir, params, work_dir)
    composed = run.compose(run.check(use_skip_list=True))
    notice_cols = (
        "to_addr",
        "cc_addr",
        "subject",
        "period_start",
        "period_end",
        "meta.days_late",
    )
    return composed.select("registry_pos", "meta.partner_id", "tax_id", *notice_cols)


class _DailyRun:
    """The pipeline steps of a single run.

    Each step writes its output under the run id, alongside that of other runs, and returns the stored data.
    A step is skipped if its output already exists, unless `redo` is set.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        params: RunParams,
        work_dir: str | None,
    ) -> None:
        self._spark = spark
        self._tables = Tables(spark, data_dir, params)
        self._params = params
        self._work_dir = work_dir
        self._folder = resolve_work_dir(spark, work_dir)
        self._documents = RunDocuments(spark, f"{self._folder}/run_documents")
        self._dispatch_id = f"{params.run_id}.{params.run_mode}"

    def finish(
        self, use_skip_list: bool, endpoint: Endpoint | None, redo: bool
    ) -> tuple[DataFrame, ...]:
        """Run all steps and return the notices, the dispatch log and the audit record."""
        endpoint = (
            None
            if self._params.simulate
            else resolve_endpoint(endpoint, self._work_dir)
        )
        units = self.check(use_skip_list)
        composed = self.compose(units)
        log = self.dispatch(composed, endpoint, redo)
        if redo and self._dispatch_id in self._documents:
            self.document(composed, log, redo)
        return composed, log, self.audit(units, composed, log, redo)

    def check(self, use_skip_list: bool) -> DataFrame:
        """Check each unit against the SLA. The results' batch label includes the settings fingerprint."""
        tables, params = self._tables, self._params
        branches = branch_freshness(tables.deliveries)
        skips = tables.skips if use_skip_list else None
        units = lateness.check_units(
            tables.registry, branches, tables.exemptions, params, skips
        )
        units = units.withColumn("run_id", F.lit(params.run_id))

        checks_table = BatchTable(self._spark, f"{self._folder}/checks", units.schema)
        label = f"{params.run_id}.{params.fingerprint}" + (
            ".with_skip_list" if use_skip_list else ""
        )
        if any(
            other.startswith(f"{params.run_id}.")
            for other in checks_table.labels() - {label}
        ):
            raise ValueError(
                f"run {params.run_id} began with other settings; give this one a run_name of its own"
            )
        return checks_table.write_once(units, label)

    def compose(self, units: DataFrame) -> DataFrame:
        """Build and save a notice for each late unit."""
        late_units = units.filter("is_late").sortWithinPartitions(
            "registry_pos", "tax_id"
        )
        notice_files = JsonFiles(
            self._spark, f"{self._folder}/notices", notices.COMPOSED_NOTICE
        )
        return notice_files.save(
            notices.compose(late_units, self._params),
            self._params.run_id,
            replace=False,
        )

    def dispatch(
        self, composed: DataFrame, endpoint: Endpoint | None, redo: bool
    ) -> DataFrame:
        """Post undelivered notices if an endpoint is given, and log every notice."""
        log_table = BatchTable(self._spark, f"{self._folder}/run_log", dispatch.RUN_LOG)
        if self._dispatch_id in log_table.labels() and not redo:
            return log_table.read(self._dispatch_id)
        sender = outbox.Sender(
            self._spark, f"{self._folder}/run_responses/{self._params.run_id}", TEXT
        )
        return log_table.write(
            sender.send_and_log(composed, endpoint), self._dispatch_id
        )

    def audit(
        self, units: DataFrame, composed: DataFrame, log: DataFrame, redo: bool
    ) -> DataFrame:
        """Write an audit record with the counts from each step, even if all step outputs are empty."""
        params = self._params
        exempt_ids = distinct_partner_ids(self._tables.exemptions)
        count_inputs = (
            units.select("is_late"),
            exempt_ids,
            composed.select("notice_id"),
            log.select("status"),
        )
        counts = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), count_inputs
        ).agg(
            F.count("is_late").alias("monitored"),
            F.count_if(~F.col("is_late")).alias("on_time"),
            F.count_if("is_late").alias("late_count"),
            F.count("partner_id").alias("exemptions"),
            F.count("notice_id").alias("notices"),
            *dispatch.log_counters(),
        )
        record = counts.drop("pending_count").select(
            F.lit(params.run_id).alias("run_id"),
            F.localtimestamp().alias("executed_at"),
            F.lit(params.run_date).alias("run_date"),
            F.lit(params.cutoff).alias("cutoff"),
            "*",
            F.lit(params.send_mode).alias("send_mode"),
            F.lit(params.run_mode).alias("run_mode"),
        )
        audit_table = BatchTable(
            self._spark,
            f"{self._folder}/run_audit",
            record.schema,
            file_format=JSON_LINES,
        )
        write = audit_table.write if redo else audit_table.write_once
        return write(record, self._dispatch_id)

    def document(self, composed: DataFrame, log: DataFrame, redo: bool) -> None:
        """Save the counters and all log entries, in registry order, as one JSON document."""
        if redo or self._dispatch_id not in self._documents:
            sort_cols = ("registry_pos", "notice_id")
            entries = log.join(composed.select(*sort_cols), "notice_id")
            self._documents.save(
                self._dispatch_id,
                audit.build_run_header(log, self._params.run_mode),
                entries,
                sort_cols,
            )

    def report(self) -> DataFrame:
        """Build the report rows from the saved audit document."""
        return audit.build_run_report(*self._documents.read(self._dispatch_id))
