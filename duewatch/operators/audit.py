"""Build audit documents from the dispatch log and validate archived ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from duewatch.functions.clock import format_iso_timestamp
from duewatch.functions.columns import (
    all_matching_labels,
    first_matching_label,
    zero_if_null,
)
from duewatch.operators.dispatch import ERROR_WORD, SENT, SIMULATED, log_counters
from duewatch.operators.runs import run_mode
from duewatch.scale.skew import get_shuffle_partitions
from duewatch.sources.schemas import BIGINT, TEXT, struct_of

IDS_PER_PAGE = 1000

DOCUMENT_ENTRY = struct_of(
    notice_id=BIGINT,
    partner_id=TEXT,
    to_addr=TEXT,
    cc_addr=TEXT,
    subject=TEXT,
    status=TEXT,
)
DOCUMENT = struct_of(
    run_id=BIGINT,
    executed_at=TEXT,
    run_mode=TEXT,
    total_payloads=BIGINT,
    sent_count=BIGINT,
    error_count=BIGINT,
    details=ArrayType(DOCUMENT_ENTRY),
)
DOCUMENT_PAGE = struct_of(DOCUMENT, page_no=BIGINT)

_COUNTERS = ("total_payloads", "sent_count", "error_count")


def documents(runs: DataFrame, log: DataFrame) -> DataFrame:
    """Build one document per scheduled run, with its counters and all its log entries ordered by notice id.

    Entries are sorted and counted per page, and only merged into one row per run in the last step. A run that
    exceeds Spark's 2 GB row limit fails the job; `document_pages` has no such limit.
    """
    headers_and_pages = _build_run_headers(runs).unionByName(
        _paginate_log(log, IDS_PER_PAGE), allowMissingColumns=True
    )
    sorted_pages = F.sort_array(F.collect_list(F.struct("page_no", "details")))
    # Set the partition count explicitly, or Spark would write the files of many small runs in a single task.
    merged = (
        headers_and_pages.repartition(get_shuffle_partitions(log), "run_id")
        .groupBy("run_id")
        .agg(
            *(F.max(name).alias(name) for name in ("executed_at", "run_mode")),
            *(zero_if_null(F.sum(name)).alias(name) for name in _COUNTERS),
            F.flatten(F.array_compact(sorted_pages["details"])).alias("details"),
        )
    )
    return merged.filter(F.col("run_mode").isNotNull())


def document_pages(runs: DataFrame, log: DataFrame, ids_per_page: int) -> DataFrame:
    """Split each run's document into pages of at most `ids_per_page` entries, each with its own counters.

    A page covers a fixed range of notice ids, which avoids sorting the whole run. A run without notices has one
    empty page with a null page number.
    """
    pages = (
        _build_run_headers(runs)
        .join(_paginate_log(log, ids_per_page), "run_id", "left")
        .fillna(0, _COUNTERS)
    )
    return pages.withColumn("details", F.coalesce("details", F.array())).select(
        *DOCUMENT_PAGE.names
    )


def _build_run_headers(runs: DataFrame) -> DataFrame:
    return runs.select(
        "run_id",
        format_iso_timestamp("started_at").alias("executed_at"),
        run_mode().alias("run_mode"),
    )


def _paginate_log(log: DataFrame, ids_per_page: int) -> DataFrame:
    page_no = (
        F.floor(F.col("notice_id").cast("decimal(20,0)") / ids_per_page)
        .cast("long")
        .alias("page_no")
    )
    entries = F.sort_array(F.collect_list(F.struct(*DOCUMENT_ENTRY.names))).alias(
        "details"
    )
    return log.groupBy("run_id", page_no).agg(*log_counters(), entries)


def build_run_header(log: DataFrame, mode: str) -> dict:
    """Build the header of a daily run's document: the current timestamp, run mode and counters."""
    header = {
        "executed_at": format_iso_timestamp(F.localtimestamp()),
        "run_mode": F.lit(mode),
    }
    return (
        log.agg(*log_counters())
        .withColumns(header)
        .select(*header, *_COUNTERS)
        .first()
        .asDict()
    )


def build_run_report(header: dict, entries: DataFrame) -> DataFrame:
    """Add a status flag and the header's run mode and counters to each numbered entry of a daily run's document."""
    counters = {name: F.lit(header[name]).cast("long") for name in _COUNTERS}
    flagged = entries.drop("logged_text").select("*", report_flag())
    return flagged.withColumns({"run_mode": F.lit(header["run_mode"]), **counters})


def extract_archived_entries(audit_logs: DataFrame) -> DataFrame:
    """Explode the entries of archived documents into log rows, numbered from 1 within each document."""
    entries = audit_logs.select(
        "log_id", "run_mode", F.posexplode("details").alias("place", "entry")
    )
    return entries.select(
        "log_id", (F.col("place") + 1).alias("entry_pos"), "run_mode", "entry.*"
    )


def report_flag() -> Column:
    """Return the `flag` column: 'ERRO' if the status reports an error, and 'OK' for any other non-null status."""
    status = F.col("status")
    return first_matching_label(
        {"ERRO": status.contains(ERROR_WORD), "OK": status.isNotNull()}
    ).alias("flag")


def format_report_lines(log: DataFrame, *leading_cols: str) -> DataFrame:
    """Format log rows for the dispatch report."""
    return log.select(
        *leading_cols,
        "partner_id",
        "to_addr",
        F.nullif("cc_addr", F.lit("")).alias("cc_addr"),
        "subject",
        "status",
        report_flag(),
        format_iso_timestamp("logged_at").alias("logged_text"),
    )


def find_counter_mismatches(audit_logs: DataFrame) -> DataFrame:
    """Find archived documents with a counter that is missing or differs from a recount of their entries."""
    statuses = F.coalesce("details.status", F.array())
    recounted = audit_logs.withColumns(
        {
            "listed_total": F.size(statuses),
            "listed_sent": F.size(
                F.filter(statuses, lambda status: status.isin(SIMULATED, SENT))
            ),
            "listed_errors": F.size(
                F.filter(statuses, lambda status: status.startswith(ERROR_WORD))
            ),
        }
    )
    recount_cols = {
        "total_payloads": "listed_total",
        "sent_count": "listed_sent",
        "error_count": "listed_errors",
    }
    mismatches = all_matching_labels(
        {
            name: ~F.col(name).eqNullSafe(F.col(recount))
            for name, recount in recount_cols.items()
        }
    )
    checked = recounted.select(
        "log_id", *recount_cols.values(), mismatches.alias("wrong_counters")
    )
    return checked.filter(F.size("wrong_counters") > 0)
