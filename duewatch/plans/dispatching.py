"""Dispatch and audit jobs for queued and saved notices."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.functions.columns import isin_integers
from duewatch.operators import audit, dispatch, notices, saved_files
from duewatch.operators.outbox import Outbox, Sender
from duewatch.operators.runs import filter_by_run_ids
from duewatch.params import REAL_RUN, SIMULATED_RUN
from duewatch.scale.skew import get_shuffle_partitions
from duewatch.sources.json_files import (
    AuditFiles,
    JsonFiles,
    read_payload_files,
    unpack_payloads,
)
from duewatch.sources.schemas import TABLE_SCHEMAS, TEXT
from duewatch.sources.store import (
    BatchTable,
    ChangedRuns,
    KeyedTable,
    RunTable,
    changed_runs,
)
from duewatch.sources.tables import Tables
from duewatch.sources.webhook import STUB_ENDPOINT, Endpoint, resolve_endpoint
from duewatch.sources.workspace import (
    cached,
    input_paths,
    materialize,
    resolve_work_dir,
)

# Each range of this many notice ids in a run's log is written by a single task.
_IDS_PER_LOG_FILE = 1_000_000


def notice_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's first message and notice count, for review before sending."""
    return notices.get_first_notice_per_run(Tables(spark, data_dir).notices)


def notice_json_roundtrip(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export the queue to JSON notice files and read it back as the dispatch step does."""
    export_files = JsonFiles(
        spark,
        f"{resolve_work_dir(spark, work_dir)}/queue_export",
        TABLE_SCHEMAS["notice_queue"],
    )
    saved = export_files.save(Tables(spark, data_dir).notices.distinct(), "queue")
    message_cols = ("to_addr", "cc_addr", "subject", "body", "importance")
    return saved.select(
        "notice_id",
        "run_id",
        *message_cols,
        F.col("meta").isNotNull().alias("has_meta"),
        "meta.*",
    )


def dispatch_outbox(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Enqueue each sendable notice as a JSON message for the mail sender, and return the outbox.

    The run schedule is ignored. To exclude notices from dry runs, use `production_dispatch_run`.
    """
    outbox = Outbox(spark, resolve_work_dir(spark, work_dir))
    outbox.queue(Tables(spark, data_dir).notices)
    return outbox.read()


def webhook_dispatch(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    endpoint: Endpoint | None = None,
    run_ids: Sequence[int] = (),
    send: bool = False,
) -> DataFrame:
    """Post the queue's unsent messages to the mail endpoint, then write and return a log of all notices.

    Notices that belong to a dry run, were already delivered, or lack a recipient or subject are logged with
    the skip reason and a null status. A failed request is logged and does not block the others. Rerunning with
    the same `work_dir` posts only undelivered notices.

    Args:
        endpoint: the endpoint to post to. Defaults to `WEBHOOK_URL`.
        run_ids: the runs to process. Defaults to all runs.
        send: post the messages, which requires an endpoint and a `work_dir`. If false, the status is 'simulado'.
    """
    endpoint = resolve_endpoint(endpoint, work_dir) if send else None
    tables = Tables(spark, data_dir)
    folder = resolve_work_dir(spark, work_dir)
    decisions = materialize(
        dispatch.with_dispatch_decision(
            filter_by_run_ids(tables.notices, run_ids), tables.runs, tables.responses
        )
    )
    should_post = F.col("handling") == dispatch.POST
    posted = Sender(spark, f"{folder}/webhook_responses").send_and_log(
        decisions.filter(should_post), endpoint
    )

    log_cols = (
        "notice_id",
        "run_id",
        "partner_id",
        "to_addr",
        "cc_addr",
        "subject",
        "handling",
    )
    skipped = dispatch.with_log_defaults(
        notices.with_partner_id(decisions.filter(~should_post))
    ).select(*log_cols)
    log = skipped.unionByName(
        posted.withColumn("handling", F.lit(dispatch.POST)), allowMissingColumns=True
    )
    stored_log = BatchTable(spark, f"{folder}/webhook_log", log.schema).write(
        dispatch.with_log_time(log)
    )
    return stored_log.select(*log_cols, "status")


def simulated_dispatch_run(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    saved_run: str | None = None,
) -> DataFrame:
    """Dry-run the dispatch of saved notice files: log and audit every notice without calling an endpoint.

    Unreadable files and payloads missing a recipient or subject go to `trial_quarantine`, the rest to
    `trial_log`. Each readable file gets a record in `trial_audit`, even if it is empty.

    Args:
        saved_run: a run id, such as 20260715-Teste, whose notices in `work_dir` are read instead of `payload_files`.
    """
    folder = resolve_work_dir(spark, work_dir)

    def append_new_rows(
        table_name: str, df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        table = BatchTable(spark, f"{folder}/{table_name}", df.schema)
        table.append_new(df, keys)
        return table.read()

    with cached(
        _read_saved_payloads(spark, data_dir, folder, saved_run).drop("body", "message")
    ) as payloads:
        entries = saved_files.trial_log(payloads)
        append_new_rows(
            "trial_quarantine",
            saved_files.get_quarantined_payloads(payloads),
            saved_files.PAYLOAD_KEYS,
        )
        log = append_new_rows("trial_log", entries, saved_files.PAYLOAD_KEYS)
        append_new_rows(
            "trial_audit",
            saved_files.build_audit_records(payloads, entries, SIMULATED_RUN),
            ["file_id"],
        )
    return log.drop("logged_at")


def saved_notice_send(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    saved_run: str | None = None,
    endpoint: Endpoint | None = None,
    send: bool = False,
) -> DataFrame:
    """Post each message in the saved notice files as is, without its metadata, and return the log.

    Upserts into `quarantine`, `log` and `audit` (one record per readable file). A failed request does not block
    the others, and rerunning with the same `work_dir` posts only undelivered messages.

    Args:
        saved_run: a run id, such as 20260715-Teste, whose notices in `work_dir` are read instead of `payload_files`.
        endpoint: the endpoint to post to. Defaults to `WEBHOOK_URL`.
        send: post the messages and write the tables to `saved_send`. If false, use an offline stub endpoint
            that rejects messages without a body, and write the tables to `saved_send_stand_in`.
    """
    endpoint = resolve_endpoint(endpoint, work_dir) if send else STUB_ENDPOINT
    folder = resolve_work_dir(spark, work_dir)
    output_dir = f"{folder}/saved_send" if send else f"{folder}/saved_send_stand_in"

    def upsert(table_name: str, df: DataFrame, keys: Sequence[str]) -> None:
        KeyedTable(spark, f"{output_dir}/{table_name}", df.schema, keys).apply(df)

    payloads = materialize(_read_saved_payloads(spark, data_dir, folder, saved_run))
    upsert(
        "quarantine",
        saved_files.get_quarantined_payloads(payloads),
        saved_files.PAYLOAD_KEYS,
    )
    log = materialize(
        saved_files.post_and_log(
            payloads, Sender(spark, f"{output_dir}/responses", TEXT), endpoint
        )
    )
    upsert("log", log.drop("body"), saved_files.PAYLOAD_KEYS)
    upsert(
        "audit", saved_files.build_audit_records(payloads, log, REAL_RUN), ["file_id"]
    )
    return log.drop("logged_at")


def production_dispatch_run(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Enqueue the notices of real runs for the mail sender, and build the log and audit from its responses.

    Writes `outbox`, `dispatch_log` (partitioned by run), per-run counters to `dispatch_audit` and
    unresolved failures to `dispatch_failures`. Returns the stored log. The job is incremental: later calls
    process only the runs with new notices or responses.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_work_dir(spark, work_dir)
    logs = RunTable(spark, f"{folder}/dispatch_log", dispatch.QUEUE_LOG)
    digests = dispatch.compute_run_digests(
        tables.runs, tables.notices, tables.responses
    )
    with changed_runs(digests, f"{folder}/dispatch_log/digests") as changed:
        if changed.ids:
            _dispatch_runs(spark, tables, changed, logs, folder)
    return logs.read()


def dispatch_resume(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Requeue the unsent notices that are still relevant after an interruption, and record why others are skipped."""
    tables = Tables(spark, data_dir)
    folder = resolve_work_dir(spark, work_dir)
    next_actions = dispatch.determine_next_actions(
        tables.notices, tables.responses, tables.runs, tables.deliveries
    )
    decisions = BatchTable(
        spark, f"{folder}/resume_decisions", next_actions.schema
    ).write(next_actions, "latest")
    to_resend = decisions.filter(F.col("next_action") == dispatch.RESEND)
    attempts = to_resend.select("notice_id", F.col("attempts").alias("prior_attempts"))
    Outbox(spark, folder).queue_again(tables.notices, attempts)
    return decisions


def failed_dispatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the notices that failed on every attempt, with the last error."""
    tables = Tables(spark, data_dir)
    return dispatch.find_undelivered_notices(tables.notices, tables.responses)


def duplicate_sends(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the notices that were delivered more than once."""
    tables = Tables(spark, data_dir)
    return dispatch.find_duplicate_sends(tables.notices, tables.responses)


def dispatch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one report row, flagged OK or ERRO, for each queued notice that is no longer pending."""
    completed = _build_dispatch_log(Tables(spark, data_dir)).filter(
        F.col("status") != dispatch.PENDING
    )
    return audit.format_report_lines(
        completed.withColumnRenamed("last_response_at", "logged_at"),
        "notice_id",
        "run_id",
    )


def dispatch_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sent, failed and pending notices of each scheduled run."""
    tables = Tables(spark, data_dir)
    return dispatch.compute_run_totals(tables.runs, _build_dispatch_log(tables))


def endpoint_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the time intervals in which most requests to the mail endpoint failed."""
    return dispatch.detect_outages(Tables(spark, data_dir).responses)


def run_timing_report(
    spark: SparkSession,
    data_dir: str,
    promised_seconds: int = 300,
    timeout_ms: int = 30_000,
) -> DataFrame:
    """Report, for each real run, how much mail was sent within `promised_seconds` and the endpoint latency."""
    tables = Tables(spark, data_dir)
    return dispatch.compute_run_timings(
        tables.runs, tables.notices, tables.responses, promised_seconds, timeout_ms
    )


def audit_record(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Save each run's counters and all its log entries as one nested JSON document, and return the saved documents.

    Later calls rebuild only the documents of changed runs. The job fails if a run is too large for one row;
    `audit_record_pages` supports runs of any size.
    """
    path = f"{resolve_work_dir(spark, work_dir)}/audit_documents"
    return _refresh_audit_documents(
        AuditFiles(spark, path, audit.DOCUMENT),
        path,
        Tables(spark, data_dir),
        audit.documents,
    )


def audit_record_pages(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    ids_per_page: int = audit.IDS_PER_PAGE,
    run_ids: Sequence[int] = (),
) -> DataFrame:
    """Save the audit documents of all runs, or of those in `run_ids`, in pages of a bounded size."""
    path = f"{resolve_work_dir(spark, work_dir)}/audit_pages_of_{ids_per_page}"
    audit_files = AuditFiles(spark, path, audit.DOCUMENT_PAGE, "page_no")
    build_fn = partial(audit.document_pages, ids_per_page=ids_per_page)
    return _refresh_audit_documents(
        audit_files, path, Tables(spark, data_dir), build_fn, run_ids
    )


def audit_log_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the archived audit documents into one report row per message, flagged OK or ERRO."""
    entries = audit.extract_archived_entries(Tables(spark, data_dir).audit_logs)
    return audit.format_report_lines(entries, "log_id", "entry_pos", "run_mode")


def audit_counter_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the archived audit documents whose counters do not match their entries."""
    return audit.find_counter_mismatches(Tables(spark, data_dir).audit_logs)


def _build_dispatch_log(tables: Tables, run_ids: Sequence[int] = ()) -> DataFrame:
    queue = dispatch.with_simulate_flag(
        filter_by_run_ids(tables.notices, run_ids), tables.runs
    )
    return dispatch.dispatch_log(queue, tables.responses)


def _read_saved_payloads(
    spark: SparkSession, data_dir: str, folder: str, saved_run: str | None
) -> DataFrame:
    if saved_run is None:
        return unpack_payloads(Tables(spark, data_dir).payload_files)
    paths = input_paths(
        JsonFiles(spark, f"{folder}/notices", notices.COMPOSED_NOTICE).read(saved_run)
    )
    if not paths:
        raise ValueError(f"the run {saved_run} has saved no notices in {folder}")
    return unpack_payloads(read_payload_files(spark, paths))


def _dispatch_runs(
    spark: SparkSession, tables: Tables, runs: ChangedRuns, logs: RunTable, folder: str
) -> None:
    """Refresh the dispatch outputs of the given runs, retaining log entries for notices no longer in the queue."""
    queue = dispatch.with_simulate_flag(
        filter_by_run_ids(tables.notices, runs.ids), tables.runs
    )
    Outbox(spark, folder).queue(queue.filter(~F.col("simulate")), runs.ids)

    dequeued = logs.read_runs(runs.ids).join(
        queue.select("notice_id").distinct(), "notice_id", "left_anti"
    )
    entries = dispatch.dispatch_log(queue, tables.responses).unionByName(dequeued)
    partition_cols = ("run_id", F.floor(F.col("notice_id") / _IDS_PER_LOG_FILE))
    log = logs.replace(
        runs.frame,
        entries.repartition(get_shuffle_partitions(entries), *partition_cols),
    )

    totals = dispatch.compute_run_totals(
        runs.frame.join(tables.runs, "run_id", "left"), log
    )
    KeyedTable(spark, f"{folder}/dispatch_audit", totals.schema, ["run_id"]).apply(
        totals
    )
    failures = dispatch.find_logged_failures(log)
    failures_table = BatchTable(spark, f"{folder}/dispatch_failures", failures.schema)
    failures_table.write(
        failures_table.read()
        .filter(~isin_integers("run_id", runs.ids))
        .union(failures),
        "open",
    )


def _refresh_audit_documents(
    audit_files: AuditFiles,
    path: str,
    tables: Tables,
    build_fn: Callable[[DataFrame, DataFrame], DataFrame],
    run_ids: Sequence[int] = (),
) -> DataFrame:
    """Rebuild the documents of changed runs with `build_fn(runs, log)`, and return all saved documents."""
    digests = filter_by_run_ids(
        dispatch.compute_run_digests(tables.runs, tables.notices, tables.responses),
        run_ids,
    )
    with changed_runs(
        digests.join(tables.runs, "run_id", "left_semi"), f"{path}/digests"
    ) as changed:
        if changed.ids:
            audit_files.save(
                changed.frame,
                build_fn(
                    filter_by_run_ids(tables.runs, changed.ids),
                    _build_dispatch_log(tables, changed.ids),
                ),
            )
    return audit_files.read()
