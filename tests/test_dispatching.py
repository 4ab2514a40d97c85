"""Tests for the tables written by the dispatch jobs. All addresses and the malformed file are synthetic."""

import json
from datetime import date, datetime

import pytest

from duewatch.plans import dispatching
from duewatch.sources.store import read_stored_table
from tests.support import (
    add_rows,
    assert_same_rows,
    stop_while_writing,
    read_committed_rows,
    write_tables,
    written_plans,
)

MORNING = datetime(2026, 7, 1, 8)


def notice(notice_id, run_id, **overrides):
    defaults = {
        "to_addr": "p@firm.example",
        "subject": "Reminder",
        "meta": {"partner_id": f"P{notice_id}"},
    }
    return {
        "notice_id": notice_id,
        "run_id": run_id,
        "created_at": MORNING,
        **defaults,
        **overrides,
    }


def response(response_id, notice_id, http_status):
    return {
        "response_id": response_id,
        "notice_id": notice_id,
        "responded_at": MORNING,
        "http_status": http_status,
    }


def run(run_id, simulate=False):
    return {
        "run_id": run_id,
        "run_date": date(2026, 7, 1),
        "started_at": MORNING,
        "simulate": simulate,
    }


@pytest.fixture
def data_dir(tmp_path):
    """Write source tables for five notices.

    Notice 1 was sent, 2 failed, 3 was never attempted, 4 has no recipient and 5 is simulated.
    """
    return write_tables(
        tmp_path / "tables",
        sla_runs=[run(1), run(2, simulate=True), run(3)],
        notice_queue=[
            notice(1, 1),
            notice(2, 1),
            notice(2, 1),
            notice(3, 1),
            notice(4, 1, to_addr=None),
            notice(5, 2),
        ],
        dispatch_responses=[response(1, 1, 200), response(2, 2, 500)],
    )


@pytest.fixture
def next_day_dir(tmp_path):
    return write_tables(
        tmp_path / "next_day", sla_runs=[run(9)], notice_queue=[notice(90, 9)]
    )


@pytest.fixture
def work(tmp_path):
    return tmp_path / "work"


def columns(table_dir, *column_names):
    return sorted(
        tuple(row[name] for name in column_names)
        for row in read_committed_rows(table_dir)
    )


def test_message_is_compact_json_with_minimal_escaping(spark, tmp_path):
    queue = [notice(1, 1, subject='ç/"\\\b\f\n\r\t\x1f\U0001f600')]
    (row,) = dispatching.dispatch_outbox(
        spark, write_tables(tmp_path, notice_queue=queue)
    ).collect()
    subject = r"ç/\"\\\b\f\n\r\t" + "\\" + "u001F\U0001f600"
    assert (
        row.message
        == f'{{"to":"p@firm.example","cc":"","subject":"{subject}","body":null,"importance":null}}'
    )


def test_production_dispatch_is_idempotent(spark, data_dir, work):
    first_result = dispatching.production_dispatch_run(spark, data_dir, work).collect()
    assert columns(work / "dispatch_failures", "notice_id", "error_text") == [
        (2, "HTTP 500")
    ]
    assert_same_rows(
        dispatching.production_dispatch_run(spark, data_dir, work), first_result
    )

    assert columns(work / "outbox", "notice_id") == [(1,), (2,), (3,)]
    assert columns(work / "unsendable_notices", "notice_id", "reason") == [
        (4, "no_recipient")
    ]
    assert columns(work / "dispatch_log" / "rows", "notice_id", "run_id") == [
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 1),
        (5, 2),
    ]
    audit_counts = columns(
        work / "dispatch_audit", "run_id", "total_payloads", "sent_count", "error_count"
    )
    assert audit_counts == [(1, 4, 1, 1), (2, 1, 1, 0), (3, 0, 0, 0)]


def test_dispatch_log_upserts_new_responses_and_preserves_earlier_runs(
    spark, data_dir, next_day_dir, work
):
    dispatching.production_dispatch_run(spark, data_dir, work)
    add_rows(next_day_dir, "notice_queue", [notice(2, 1)])
    add_rows(next_day_dir, "dispatch_responses", [response(3, 2, 200)])
    log_df = dispatching.production_dispatch_run(spark, next_day_dir, work)
    statuses = [row.status for row in sorted(log_df.collect())]
    assert statuses == [
        "enviado",
        "enviado",
        "pendente",
        "pendente",
        "simulado",
        "pendente",
    ]
    audit_df = read_stored_table(spark, f"{work}/dispatch_audit", ["run_id"]).select(
        "run_id", "run_mode", "sent_count"
    )
    assert_same_rows(
        audit_df,
        [
            (1, "PRODUCAO", 2),
            (2, "SIMULACAO", 1),
            (3, "PRODUCAO", 0),
            (9, "PRODUCAO", 0),
        ],
    )


def test_resume_requeues_notice_only_after_new_failure(spark, data_dir, work):
    dispatching.production_dispatch_run(spark, data_dir, work)
    for _ in range(2):
        actions_df = dispatching.dispatch_resume(spark, data_dir, work)
    assert {row.notice_id: row.next_action for row in actions_df.collect()} == {
        2: "resend",
        3: "resend",
        4: "invalid",
    }
    assert columns(work / "outbox", "notice_id", "prior_attempts") == [
        (1, 0),
        (2, 0),
        (2, 1),
        (3, 0),
    ]


def test_dispatch_after_resume_does_not_requeue_resent_notices(spark, data_dir, work):
    dispatching.dispatch_resume(spark, data_dir, work)
    dispatching.production_dispatch_run(spark, data_dir, work)
    assert columns(work / "outbox", "notice_id") == [(1,), (2,), (3,)]


def test_audit_writes_one_file_per_run_and_preserves_other_runs(
    spark, data_dir, next_day_dir, work
):
    dispatching.audit_record(spark, data_dir, work)
    add_rows(next_day_dir, "sla_runs", [run(3)])
    documents_df = dispatching.audit_record(spark, next_day_dir, work)
    assert {row.run_id: len(row.details) for row in documents_df.collect()} == {
        1: 4,
        2: 1,
        3: 0,
        9: 1,
    }
    (file,) = work.glob("audit_documents/rows/*/*/run_id=3/*.json")
    assert json.loads(file.read_text()) == {
        "data_execucao": "2026-07-01T08:00:00",
        "modo": "PRODUCAO",
        "total_payloads": 0,
        "enviados": 0,
        "erros": 0,
        "detalhes": [],
    }


def test_large_audit_document_keeps_all_entries_in_order_and_is_not_shuffled(
    strained_spark, tmp_path, work
):
    notice_ids = range(-5000, 85_000, 3)
    queue = [notice(notice_id, 1) for notice_id in reversed(notice_ids)]
    data_dir = write_tables(tmp_path, sla_runs=[run(1)], notice_queue=queue)
    with written_plans() as plans:
        documents_df = dispatching.audit_record(strained_spark, data_dir, work)
    assert documents_df.select("total_payloads", "details.notice_id").collect() == [
        (len(notice_ids), list(notice_ids))
    ]
    (plan,) = (plan for plan in plans if "collect_list" in plan)
    assert plan.index("collect_list") < plan.index("Exchange")


@pytest.mark.parametrize(
    ("job", "table"),
    [("production_dispatch_run", "dispatch_log"), ("audit_record", "audit_documents")],
)
def test_rerun_rewrites_only_changed_run_partitions(spark, data_dir, work, job, table):
    def list_written_partitions():
        return sorted(
            (path.parent.parent.name[-1], path.name)
            for path in work.glob(f"{table}/rows/*/*/run_id=*")
        )

    run_job = getattr(dispatching, job)
    run_job(spark, data_dir, work)
    initial_partitions = list_written_partitions()
    run_job(spark, data_dir, work)
    assert list_written_partitions() == initial_partitions

    add_rows(data_dir, "dispatch_responses", [response(3, 2, 200)])
    assert_same_rows(run_job(spark, data_dir, work), run_job(spark, data_dir))
    assert list_written_partitions() == [*initial_partitions, ("2", "run_id=1")]

    add_rows(data_dir, "notice_queue", [notice(6, 3)])
    with stop_while_writing("runs"):
        run_job(spark, data_dir, work)
    assert_same_rows(run_job(spark, data_dir, work), run_job(spark, data_dir))


@pytest.mark.parametrize("resumed_first", [False, True])
def test_outbox_has_no_duplicate_notices_after_resume(
    spark, data_dir, work, resumed_first
):
    if not resumed_first:
        dispatching.dispatch_outbox(spark, data_dir, work)
    dispatching.dispatch_resume(spark, data_dir, work)
    assert sorted(
        row.notice_id
        for row in dispatching.dispatch_outbox(spark, data_dir, work).collect()
    ) == [1, 2, 3, 5]


def test_audit_page_size_is_bounded(spark, data_dir):
    pages_df = dispatching.audit_record_pages(spark, data_dir, ids_per_page=2).filter(
        "run_id = 1"
    )
    assert sorted(
        [entry.notice_id for entry in page.details] for page in pages_df.collect()
    ) == [[1], [2, 3], [4]]


def test_dry_run_records_each_file_exactly_once(spark, tmp_path, work):
    texts = [
        '[{"subject": "s"}, {"to": "p@firm.example", "subject": "s"}]',
        "[]",
        '[{"to": "cut off',
    ]
    files = [
        {"file_id": i, "run_id": 1, "file_text": text} for i, text in enumerate(texts)
    ]
    data_dir = write_tables(tmp_path / "tables", payload_files=files)
    for _ in range(2):
        log_df = dispatching.simulated_dispatch_run(spark, data_dir, work)
    assert log_df.collect() == [(0, 1, 2, "???", "p@firm.example", "", "s", "simulado")]
    assert [
        bool(row["logged_at"]) for row in read_committed_rows(work / "trial_log")
    ] == [True]
    assert columns(
        work / "trial_quarantine", "file_id", "payload_pos", "reason", "unread_text"
    ) == [
        (0, 1, "no_recipient_or_subject", None),
        (2, None, "unreadable_file", texts[2]),
    ]
    audit_rows = columns(
        work / "trial_audit",
        "file_id",
        "run_mode",
        "total_payloads",
        "sent_count",
        "error_count",
    )
    assert audit_rows == [(0, "SIMULACAO", 1, 1, 0), (1, "SIMULACAO", 0, 0, 0)]
