"""Build the dispatch log and its counters from notices and mail endpoint responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duewatch.functions.clock import to_epoch_minutes, from_epoch_minutes
from duewatch.functions.columns import first_matching_label, is_true, zero_if_null
from duewatch.operators.freshness import get_latest_load_times
from duewatch.operators.notices import deduplicate_notices, with_partner_id
from duewatch.operators.runs import run_mode
from duewatch.scale.joins import lookup_join, salted_join
from duewatch.scale.skew import find_heavy_keys
from duewatch.sources.schemas import BIGINT, INT, TEXT, TIMESTAMP, struct_of
from duewatch.sources.workspace import materialize

# Dispatch log statuses. A failure status is the error prefix followed by the error message.
SIMULATED = "simulado"
SENT = "enviado"
PENDING = "pendente"
ERROR_WORD = "erro"
ERROR_PREFIX = f"{ERROR_WORD}: "
NO_ANSWER = "sem resposta"
UNKNOWN_PARTNER = "???"

RESEND, POST = "resend", "post"
COUNTERS = ("total_payloads", "sent_count", "error_count", "pending_count")

_LOG_FIELDS = struct_of(
    partner_id=TEXT,
    to_addr=TEXT,
    cc_addr=TEXT,
    subject=TEXT,
    status=TEXT,
    attempts=INT,
    last_response_at=TIMESTAMP,
)
# Log schemas for queued notices and for scheduled runs, which generate their own notice ids.
QUEUE_LOG = struct_of(struct_of(notice_id=BIGINT, run_id=BIGINT), _LOG_FIELDS)
RUN_LOG = struct_of(
    struct_of(notice_id=TEXT, run_id=TEXT), _LOG_FIELDS, logged_at=TIMESTAMP
)


def succeeded() -> Column:
    """Return whether a response is successful: an HTTP status below 400 and no error text."""
    return is_true(F.col("http_status") < 400) & F.col("error_text").isNull()


def is_sendable() -> Column:
    """Return whether a notice has the recipient and subject required by the mail sender."""
    return F.col("to_addr").isNotNull() & F.col("subject").isNotNull()


def with_simulate_flag(queue: DataFrame, runs: DataFrame) -> DataFrame:
    """Add `simulate`: whether the notice belongs to a simulated run. It is false for unknown runs."""
    flagged = lookup_join(queue, runs.select("run_id", "simulate"), "run_id", "left")
    return flagged.withColumn("simulate", is_true("simulate"))


def with_log_defaults(entries: DataFrame) -> DataFrame:
    """Fill null `partner_id` and `cc_addr` values with the log defaults."""
    return entries.fillna({"partner_id": UNKNOWN_PARTNER, "cc_addr": ""})


def notice_outcomes(responses: DataFrame) -> DataFrame:
    """Aggregate responses per notice: attempt count, whether any succeeded, and the latest attempt's error."""
    error = F.coalesce(
        "error_text", F.concat(F.lit("HTTP "), "http_status"), F.lit(NO_ANSWER)
    )
    attempts = responses.select(
        "response_id", "notice_id", "responded_at", "http_status", "error_text"
    ).distinct()
    return attempts.groupBy("notice_id").agg(
        F.count("*").cast("int").alias("attempts"),
        F.bool_or(succeeded()).alias("got_through"),
        F.min("responded_at").alias("first_response_at"),
        F.max("responded_at").alias("last_response_at"),
        F.max_by(error, F.struct("responded_at", "response_id")).alias("last_error"),
    )


def outcome_status() -> Column:
    """Return the status expression for notices left-joined to `notice_outcomes`."""
    error_status = F.when(
        F.col("attempts").isNotNull(), F.concat(F.lit(ERROR_PREFIX), "last_error")
    )
    return F.when(F.col("got_through"), SENT).otherwise(error_status.otherwise(PENDING))


def dispatch_log(notices: DataFrame, responses: DataFrame) -> DataFrame:
    """Return one row per notice with its recipients and status. `notices` must have a `simulate` column."""
    entries = deduplicate_notices(
        notices, "run_id", "partner_id", "to_addr", "cc_addr", "subject", "simulate"
    )
    status = F.when(F.col("simulate"), SIMULATED).otherwise(outcome_status())
    return with_log_defaults(
        entries.join(notice_outcomes(responses), "notice_id", "left")
    ).select(
        "notice_id",
        "run_id",
        "partner_id",
        "to_addr",
        "cc_addr",
        "subject",
        status.alias("status"),
        zero_if_null("attempts").alias("attempts"),
        "last_response_at",
    )


def compute_run_digests(
    runs: DataFrame, queue: DataFrame, responses: DataFrame
) -> DataFrame:
    """Compute a `digest` of all log and audit inputs for each run that is scheduled or has notices.

    Only ids and hashes are shuffled.
    """
    notice_hash = F.xxhash64(
        F.to_json(
            F.struct("notice_id", "meta.partner_id", "to_addr", "cc_addr", "subject")
        )
    )
    response_hash = F.xxhash64(
        "response_id", "responded_at", "http_status", "error_text"
    ).cast("decimal(20,0)")
    response_checksums = responses.groupBy("notice_id").agg(
        F.sum(response_hash).alias("answers")
    )
    notices = queue.select(
        "notice_id", "run_id", notice_hash.alias("entry")
    ).dropDuplicates(["notice_id"])
    entry_hashes = notices.join(response_checksums, "notice_id", "left").select(
        "run_id", F.xxhash64("entry", "answers").alias("part")
    )
    run_hashes = runs.select("run_id", F.xxhash64("run_date", "started_at", "simulate"))
    return (
        entry_hashes.union(run_hashes)
        .groupBy("run_id")
        .agg(F.bit_xor("part").alias("digest"))
    )


def with_dispatch_decision(
    queue: DataFrame, runs: DataFrame, responses: DataFrame
) -> DataFrame:
    """Deduplicate notices and add `handling`: 'post', or the first matching reason not to send the notice."""
    sent = (
        responses.filter(succeeded())
        .select("notice_id", F.lit(True).alias("was_sent"))
        .distinct()
    )
    notices = (
        with_simulate_flag(queue, runs)
        .dropDuplicates(["notice_id"])
        .join(sent, "notice_id", "left")
    )
    reasons = {
        "simulated_run": F.col("simulate"),
        "already_sent": F.col("was_sent"),
        "unsendable": ~is_sendable(),
    }
    return notices.withColumn("handling", first_matching_label(reasons, POST)).drop(
        "simulate", "was_sent"
    )


def with_log_time(log: DataFrame) -> DataFrame:
    """Add `logged_at`: the time of the notice's latest response, or the current time if there is none."""
    return log.withColumn(
        "logged_at", F.coalesce("last_response_at", F.localtimestamp())
    )


def log_counters() -> list[Column]:
    """Return aggregate expressions that count log rows by status. Simulated notices count as sent."""
    status = F.col("status")
    counts = (
        F.count(status),
        F.count_if(status.isin(SIMULATED, SENT)),
        F.count_if(status.startswith(ERROR_PREFIX)),
        F.count_if(status == PENDING),
    )
    return [count.alias(name) for name, count in zip(COUNTERS, counts)]


def compute_run_totals(runs: DataFrame, log: DataFrame) -> DataFrame:
    """Compute the status counters for each run; all are 0 for a run without notices."""
    totals = runs.join(
        log.groupBy("run_id").agg(*log_counters()), "run_id", "left"
    ).fillna(0, COUNTERS)
    return totals.select("run_id", "run_date", run_mode().alias("run_mode"), *COUNTERS)


def find_logged_failures(log: DataFrame) -> DataFrame:
    """Return the notices logged as failed, with their error text."""
    error = F.substr("status", F.lit(len(ERROR_PREFIX) + 1)).alias("error_text")
    failed = log.filter(F.col("status").startswith(ERROR_PREFIX))
    return failed.select("notice_id", "run_id", "partner_id", "subject", error)


def find_undelivered_notices(queue: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the notices that were attempted at least once and never succeeded."""
    failures = notice_outcomes(responses).filter(~F.col("got_through"))
    notices = deduplicate_notices(queue, "partner_id", "subject").fillna(
        {"partner_id": UNKNOWN_PARTNER}
    )
    return notices.join(failures, "notice_id").select(
        "notice_id",
        "partner_id",
        "subject",
        "attempts",
        F.col("first_response_at").alias("first_failed_at"),
        F.col("last_response_at").alias("last_failed_at"),
        F.col("last_error").alias("error_text"),
    )


def find_duplicate_sends(queue: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the notices that the endpoint accepted more than once."""
    successes = (
        responses.filter(succeeded())
        .select("response_id", "notice_id", "responded_at")
        .distinct()
    )
    send_stats = successes.groupBy("notice_id").agg(
        F.count("*").cast("int").alias("sends"),
        F.min("responded_at").alias("first_sent_at"),
        F.max("responded_at").alias("last_sent_at"),
    )
    notices = deduplicate_notices(queue, "run_id", "partner_id", "to_addr")
    return notices.join(send_stats.filter(F.col("sends") > 1), "notice_id")


def determine_next_actions(
    queue: DataFrame, responses: DataFrame, runs: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Determine the `next_action` for each unsent notice, excluding simulated runs.

    A notice is 'invalid' without a subject or a usable recipient, 'answered' if the partner has delivered since
    it was created, and 'superseded' if the partner has a later notice. All others are marked 'resend'.
    """
    is_valid = F.col("subject").isNotNull() & is_true(F.col("to_addr").contains("@"))
    non_simulated = (
        with_simulate_flag(queue, runs)
        .filter(~F.col("simulate"))
        .withColumn("is_valid", is_valid)
    )
    unsent = (
        deduplicate_notices(
            non_simulated, "run_id", "partner_id", "created_at", "is_valid"
        )
        .join(
            notice_outcomes(responses).select("notice_id", "attempts", "got_through"),
            "notice_id",
            "left",
        )
        .filter(~is_true("got_through"))
    )

    queue = with_partner_id(queue)
    sort_key = F.struct("created_at", "notice_id")
    latest_notices = queue.groupBy("partner_id").agg(
        F.max(sort_key).alias("last_notice")
    )
    latest_activity = latest_notices.join(
        get_latest_load_times(deliveries), "partner_id", "left"
    )
    reasons = {
        "invalid": ~F.col("is_valid"),
        "answered": F.col("last_loaded_at") > F.col("created_at"),
        "superseded": F.col("last_notice") > sort_key,
    }
    return salted_join(
        unsent,
        latest_activity,
        "partner_id",
        "left",
        find_heavy_keys("partner_id", queue),
    ).select(
        "notice_id",
        "run_id",
        "partner_id",
        zero_if_null("attempts").alias("attempts"),
        first_matching_label(reasons, RESEND).alias("next_action"),
    )


def compute_run_timings(
    runs: DataFrame,
    queue: DataFrame,
    responses: DataFrame,
    sla_seconds: int,
    timeout_ms: int,
) -> DataFrame:
    """Compute on-time send counts and call latency statistics for each non-simulated run."""
    non_simulated_runs = runs.filter(~is_true("simulate")).select(
        "run_id", "started_at"
    )
    notices = lookup_join(
        deduplicate_notices(queue, "run_id"), non_simulated_runs, "run_id", "inner"
    )
    first_sends = (
        responses.filter(succeeded())
        .groupBy("notice_id")
        .agg(F.min("responded_at").alias("sent_at"))
    )
    deadline = F.col("started_at") + F.make_dt_interval(secs=F.lit(sla_seconds))
    sla_stats = (
        notices.join(first_sends, "notice_id", "left")
        .groupBy("run_id")
        .agg(
            F.count("*").alias("notices"),
            F.count_if(F.col("sent_at") <= deadline).alias("sent_in_time"),
            F.max("sent_at").alias("last_sent_at"),
        )
    )

    ms, count = F.col("ms"), F.col("count")
    latency = F.when(F.col("elapsed_ms") >= 0, F.col("elapsed_ms")).alias("ms")
    calls = responses.select("response_id", "notice_id", latency).distinct()
    calls = salted_join(
        calls, notices, "notice_id", "inner", find_heavy_keys("notice_id", responses)
    )
    # Compute percentiles from a latency histogram so the window size depends on distinct latencies, not call volume.
    run_window = Window.partitionBy("run_id")
    timed_count = F.sum(F.when(ms.isNotNull(), count))
    histogram = calls.groupBy("run_id", "ms").count()
    histogram = histogram.withColumns(
        {
            "so_far": timed_count.over(run_window.orderBy("ms")),
            "timed": timed_count.over(run_window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(F.when(F.col("so_far") * 100 >= F.col("timed") * percent, ms))

    latency_stats = histogram.groupBy("run_id").agg(
        F.sum(count).alias("calls"),
        F.sum(ms * count).alias("total_ms"),
        percentile(50).alias("median_ms"),
        percentile(95).alias("p95_ms"),
        F.sum(F.when(ms >= timeout_ms, count)).alias("timeouts"),
    )
    report = (
        non_simulated_runs.select("run_id")
        .join(sla_stats, "run_id", "left")
        .join(latency_stats, "run_id", "left")
    )
    return report.fillna(
        0, ["notices", "sent_in_time", "calls", "total_ms", "timeouts"]
    )


def detect_outages(
    responses: DataFrame,
    slot_minutes: int = 10,
    min_failure_percent: int = 80,
    min_failures: int = 3,
) -> DataFrame:
    """Detect outages: consecutive time slots that each have a failure rate of at least `min_failure_percent`."""
    slot = F.floor(to_epoch_minutes("responded_at") / slot_minutes).alias("slot")
    attempts = responses.select(
        "response_id", slot, (~succeeded()).alias("failed")
    ).distinct()
    slot_stats = attempts.groupBy("slot").agg(
        F.count("*").alias("responses"), F.count_if("failed").alias("failures")
    )
    failing_slots = slot_stats.filter(
        F.col("failures") * 100 >= F.col("responses") * min_failure_percent
    )

    # An unpartitioned window is safe: the slot count is bounded by time, not traffic (52,560 ten-minute slots a year).
    grouped_slots = failing_slots.withColumn(
        "series", F.col("slot") - F.row_number().over(Window.orderBy("slot"))
    )
    series_window = Window.partitionBy("series")
    outage_cols = {
        "outage_start": from_epoch_minutes(
            F.min("slot").over(series_window) * slot_minutes
        ),
        "outage_end": from_epoch_minutes(
            (F.max("slot").over(series_window) + 1) * slot_minutes
        ),
        "responses": F.sum("responses").over(series_window),
        "failures": F.sum("failures").over(series_window),
    }
    outage_slots = materialize(
        grouped_slots.withColumns(outage_cols).filter(F.col("failures") >= min_failures)
    )
    affected_attempts = lookup_join(
        responses.filter(~succeeded()).select("notice_id", slot),
        outage_slots,
        "slot",
        "inner",
    )
    return affected_attempts.groupBy(*outage_cols).agg(
        F.count_distinct("notice_id").alias("notices_hit")
    )
