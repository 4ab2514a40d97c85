"""Dry-run and live dispatch of saved notice files, using the rows produced by `unpack_payloads`."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duewatch.functions.columns import first_matching_label
from duewatch.operators.audit import report_flag
from duewatch.operators.dispatch import (
    SIMULATED,
    is_sendable,
    log_counters,
    notice_outcomes,
    outcome_status,
    with_log_defaults,
    with_log_time,
)
from duewatch.operators.outbox import Sender
from duewatch.sources.webhook import Endpoint

PAYLOAD_KEYS = ("file_id", "payload_pos")
_ENTRY = (
    "file_id",
    "run_id",
    "payload_pos",
    "partner_id",
    "to_addr",
    "cc_addr",
    "subject",
)


def get_quarantined_payloads(payloads: DataFrame) -> DataFrame:
    """Return unreadable files with their raw text, and payloads missing a recipient or subject."""
    reasons = {
        "unreadable_file": ~F.col("readable"),
        "no_recipient_or_subject": F.col("payload_pos").isNotNull() & ~is_sendable(),
    }
    return payloads.select(
        *_ENTRY, "unread_text", first_matching_label(reasons).alias("reason")
    ).dropna(subset=["reason"])


def trial_log(payloads: DataFrame) -> DataFrame:
    """Build one log row per sendable payload, with a simulated status and the current timestamp."""
    entries = with_log_defaults(payloads.filter(is_sendable()).select(*_ENTRY))
    return entries.withColumns(
        {"status": F.lit(SIMULATED), "logged_at": F.localtimestamp()}
    )


def post_and_log(payloads: DataFrame, sender: Sender, endpoint: Endpoint) -> DataFrame:
    """Post the sendable payloads not yet delivered, and return a log row for every sendable payload."""
    entries = payloads.filter(is_sendable()).withColumn(
        "notice_id", F.concat_ws("/", *PAYLOAD_KEYS)
    )
    sender.send(entries.select("notice_id", "run_id", "message"), endpoint)
    outcomes = with_log_time(
        entries.join(notice_outcomes(sender.responses()), "notice_id", "left")
    )
    posted_keys = F.sort_array(F.array_distinct(F.json_object_keys("message"))).alias(
        "posted_keys"
    )
    log = with_log_defaults(outcomes).select(
        *_ENTRY, "body", posted_keys, outcome_status().alias("status"), "logged_at"
    )
    return log.select("*", report_flag())


def build_audit_records(payloads: DataFrame, log: DataFrame, mode: str) -> DataFrame:
    """Aggregate the dispatch counters for each readable file. All counters are 0 for an empty file."""
    files = payloads.filter("readable").select("file_id", "run_id")
    combined = files.unionByName(
        log.select("file_id", "run_id", "status"), allowMissingColumns=True
    )
    counters = combined.groupBy("file_id", "run_id").agg(*log_counters())
    return counters.withColumns(
        {"run_mode": F.lit(mode), "executed_at": F.localtimestamp()}
    )
