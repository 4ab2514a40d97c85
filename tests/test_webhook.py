"""Test webhook dispatch with the network mocked. All addresses and the token are dummy values."""

import io
import json
import urllib.request
from collections import Counter
from contextlib import suppress
from dataclasses import replace
from datetime import date
from email.message import Message
from urllib.response import addinfourl
from uuid import uuid4

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from duewatch.operators.outbox import Sender
from duewatch.params import DEFAULT_PRODUCTION_RUN, DEFAULT_RUN
from duewatch.plans.daily_run import daily_run_report, daily_sla_run, late_notices_run
from duewatch.plans.dispatching import (
    saved_notice_send,
    simulated_dispatch_run,
    webhook_dispatch,
)
from duewatch.sources.store import read_stored_table
from duewatch.sources.webhook import Endpoint
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    make_responses,
    assert_same_rows,
    july_at,
    delivery,
    make_notice,
    make_registry_rows,
    make_scheduled_run,
    stop_while_writing,
    read_committed_rows,
    write_tables,
    written_plans,
)

URL = "https://mail.invalid/hook?token=made-up"

# Request metadata that the fake mailer records with each message.
CALL_DETAILS = {"Content-Type", "Idempotency-Key", "timeout"}


class FakeMailer:
    """Fake endpoint that records each request to a file and simulates failures based on the message subject."""

    def __init__(self, calls_dir):
        self.folder = calls_dir
        calls_dir.mkdir()

    def endpoint(self, healthy=False):
        calls_dir = self.folder

        def transport(url, body, headers, timeout):
            message = json.loads(body)
            (calls_dir / uuid4().hex).write_text(
                json.dumps({**message, **headers, "timeout": timeout})
            )
            if message["subject"] == "hang" and not healthy:
                raise TimeoutError(f"no answer from {url}")
            return (
                503
                if str(message["subject"]).endswith("refuse") and not healthy
                else 202
            )

        return Endpoint(URL, senders=2, transport=transport)

    def calls(self):
        return [json.loads(file.read_text()) for file in self.folder.iterdir()]


@pytest.fixture
def mailer(tmp_path):
    return FakeMailer(tmp_path / "calls")


@pytest.fixture
def queue_dir(tmp_path):
    subjects = ["olá", "refuse", "hang", None, "sent before", "rehearsed"]
    queue = [
        make_notice("A", id_, july_at(1), to_addr="p@firm.example", subject=text)
        for id_, text in enumerate(subjects)
    ]
    queue[-1]["run_id"] = 2
    return write_tables(
        tmp_path / "tables",
        notice_queue=queue + queue[:1],
        sla_runs=[make_scheduled_run(2, simulate=True)],
        dispatch_responses=make_responses(
            (0, july_at(1), 500), (4, july_at(1), 399), (5, july_at(1), 200)
        ),
    )


def test_dispatch_logs_failures_and_retries_only_failed_notices(
    spark, queue_dir, mailer, tmp_path
):
    log_df = webhook_dispatch(
        spark, queue_dir, tmp_path / "work", mailer.endpoint(), send=True
    )
    assert [row[-2:] for row in sorted(log_df.collect())] == [
        ("post", "enviado"),
        ("post", "erro: HTTP 503"),
        ("post", "erro: TimeoutError: no answer from <endpoint>"),
        ("unsendable", None),
        ("already_sent", None),
        ("simulated_run", None),
    ]
    assert len(mailer.calls()) == 3
    assert all(
        call["timeout"] == 30 and "_metadata" not in call for call in mailer.calls()
    )
    assert [
        bool(row["logged_at"])
        for row in read_committed_rows(tmp_path / "work" / "webhook_log")
    ] == [True] * 6

    log_df = webhook_dispatch(
        spark, queue_dir, tmp_path / "work", mailer.endpoint(healthy=True), send=True
    )
    assert [row.status for row in sorted(log_df.collect())] == ["enviado"] * 3 + [
        None
    ] * 3
    assert len(mailer.calls()) == 5
    assert len({call["Idempotency-Key"] for call in mailer.calls()}) == 3


def test_dispatch_defaults_to_dry_run_even_with_endpoint(
    spark, queue_dir, mailer, tmp_path, monkeypatch
):
    monkeypatch.setenv("WEBHOOK_URL", URL)
    for endpoint in (None, mailer.endpoint()):
        log_df = webhook_dispatch(spark, queue_dir, tmp_path / "work", endpoint)
        assert [row.status for row in sorted(log_df.collect())] == ["simulado"] * 3 + [
            None
        ] * 3
    assert not mailer.calls()


@pytest.mark.parametrize("job", [webhook_dispatch, saved_notice_send])
def test_send_requires_endpoint_and_work_dir(spark, queue_dir, mailer, tmp_path, job):
    with pytest.raises(ValueError, match="WEBHOOK_URL"):
        job(spark, queue_dir, tmp_path / "work", send=True)
    with pytest.raises(ValueError, match="work_dir"):
        job(spark, queue_dir, endpoint=mailer.endpoint(), send=True)


def test_dispatch_filters_by_run_ids(spark, queue_dir, mailer, tmp_path):
    assert webhook_dispatch(
        spark, queue_dir, tmp_path, mailer.endpoint(), run_ids=[3], send=True
    ).isEmpty()
    assert not mailer.calls()


def make_messages(spark, count):
    message = F.to_json(F.struct(F.col("id").alias("subject"))).alias("message")
    return spark.range(count).select(
        F.col("id").alias("notice_id"), F.lit(1).alias("run_id"), message
    )


def test_single_pass_posts_each_message_once_within_rate_limit(spark, mailer, tmp_path):
    sender = Sender(spark, str(tmp_path / "responses"))
    endpoint = replace(mailer.endpoint(), messages_per_second=12)
    with written_plans() as plans:
        sender.send(make_messages(spark, 25), endpoint, messages_per_task=10)
    assert sorted(call["subject"] for call in mailer.calls()) == list(range(25))
    assert sum("MapInPandas" in plan for plan in plans) == 1
    timestamps = [row.responded_at for row in sender.responses().collect()]
    assert (max(timestamps) - min(timestamps)).total_seconds() >= 1.8


def test_failed_job_preserves_responses_from_completed_tasks(spark, mailer, tmp_path):
    post = mailer.endpoint().transport

    def fail_on_last_partition(*args):
        if TaskContext.get().partitionId() == 11:
            raise SystemExit
        return post(*args)

    sender = Sender(spark, str(tmp_path / "responses"))
    messages_df = make_messages(spark, 120)
    with pytest.raises(Exception, match="SystemExit"):
        sender.send(
            messages_df,
            replace(mailer.endpoint(), transport=fail_on_last_partition),
            messages_per_task=10,
        )
    acknowledged_ids = {row.notice_id for row in sender.responses().collect()}
    sender.send(messages_df, mailer.endpoint())
    post_counts = Counter(call["subject"] for call in mailer.calls())
    assert (
        len(acknowledged_ids) > 40
        and len(post_counts) == 120
        and {post_counts[id_] for id_ in acknowledged_ids} == {1}
    )


def test_saved_messages_are_posted_with_only_metadata_removed(spark, mailer, tmp_path):
    message = {
        "to": "p@firm.example",
        "subject": "olá",
        "body": "b",
        "cc": None,
        "é": [1, "1", {"_metadata": 2.5}],
    }
    payloads = [
        message | {"_metadata": {"distribuidor_id": "A"}},
        {"subject": "s"},
        {"to": "q", "subject": "refuse"},
    ]
    file_texts = [json.dumps(payloads, indent=2), "[]", '[{"to": "cut off']
    files = [
        {"file_id": file_id, "run_id": 1, "file_text": text}
        for file_id, text in enumerate(file_texts)
    ]
    data_dir = write_tables(tmp_path / "tables", payload_files=files)
    work_dir = tmp_path / "work"

    assert sorted(
        saved_notice_send(
            spark, data_dir, work_dir, endpoint=mailer.endpoint()
        ).collect()
    ) == [
        (
            0,
            1,
            1,
            "A",
            "p@firm.example",
            "",
            "olá",
            "b",
            ["body", "cc", "subject", "to", "é"],
            "enviado",
            "OK",
        ),
        (
            0,
            1,
            3,
            "???",
            "q",
            "",
            "refuse",
            None,
            ["subject", "to"],
            "erro: HTTP 400",
            "ERRO",
        ),
    ]
    assert not mailer.calls()

    for _ in range(2):
        saved_notice_send(
            spark, data_dir, work_dir, endpoint=mailer.endpoint(), send=True
        )
    posted_payloads = [
        {key: call[key] for key in call if key not in CALL_DETAILS}
        for call in mailer.calls()
    ]
    assert sorted(posted_payloads, key=len) == [payloads[2], payloads[2], message]
    audit_df = read_stored_table(spark, f"{work_dir}/saved_send/audit", ["file_id"])
    counts_df = audit_df.select(
        "file_id", "run_mode", "total_payloads", "sent_count", "error_count"
    )
    assert sorted(counts_df.collect()) == [
        (0, "PRODUCAO", 2, 1, 1),
        (1, "PRODUCAO", 0, 0, 0),
    ]
    quarantine_df = read_stored_table(
        spark, f"{work_dir}/saved_send/quarantine", ["file_id", "payload_pos"]
    )
    assert sorted(row.reason for row in quarantine_df.collect()) == [
        "no_recipient_or_subject",
        "unreadable_file",
    ]


def test_payload_file_parsing_matches_stdlib_json(
    strained_spark, awkward_dir, empty_dir
):
    expected = []
    for file in generate_edge_case_tables()["payload_files"]:
        with suppress(TypeError, ValueError):
            payloads = json.loads(file["file_text"])
            if isinstance(payloads, list) and all(
                isinstance(payload, dict) for payload in payloads
            ):
                expected += [
                    (
                        file["file_id"],
                        position,
                        payload["subject"],
                        sorted(payload.keys() - {"_metadata"}),
                    )
                    for position, payload in enumerate(payloads, 1)
                    if None not in (payload.get("to"), payload.get("subject"))
                ]
    log_df = saved_notice_send(strained_spark, awkward_dir)
    assert_same_rows(
        log_df.select("file_id", "payload_pos", "subject", "posted_keys"), expected
    )
    assert saved_notice_send(strained_spark, empty_dir).isEmpty()


def test_daily_check_notices_support_dry_run_and_send(spark, mailer, tmp_path):
    late_deliveries = [delivery(partner, date(2026, 7, 1)) for partner in "AB"]
    data_dir = write_tables(
        tmp_path / "tables",
        partner_registry=make_registry_rows("A", "B"),
        deliveries=late_deliveries,
    )
    work_dir = tmp_path / "the work"
    run_id = DEFAULT_RUN.run_id
    notices_df = late_notices_run(spark, data_dir, work_dir=work_dir).select(
        "partner_id", "to_addr", "subject"
    )
    assert_same_rows(
        simulated_dispatch_run(spark, data_dir, work_dir, run_id).select(
            notices_df.columns
        ),
        notices_df,
    )
    sent_df = saved_notice_send(
        spark, data_dir, work_dir, run_id, mailer.endpoint(), send=True
    )
    assert_same_rows(
        sent_df.where("flag = 'OK'").select(notices_df.columns), notices_df
    )
    posted_keys = [call.keys() - CALL_DETAILS for call in mailer.calls()]
    assert posted_keys == [{"to", "cc", "subject", "body", "importance"}] * 2
    with pytest.raises(ValueError, match="has saved no notices"):
        simulated_dispatch_run(spark, data_dir, work_dir, "20260714-Teste")


def test_daily_run_interrupted_after_sending_does_not_resend(spark, mailer, tmp_path):
    data_dir = write_tables(
        tmp_path / "tables",
        partner_registry=make_registry_rows("A", "B", email_partner="p@firm.example"),
        deliveries=[delivery("A", date(2026, 7, 1)), delivery("B", date(2026, 7, 15))],
    )
    work_dir = tmp_path / "work"
    live_params = replace(DEFAULT_PRODUCTION_RUN, simulate=False)
    daily_sla_run(
        spark, data_dir, DEFAULT_PRODUCTION_RUN, work_dir, endpoint=mailer.endpoint()
    )
    assert not mailer.calls()

    with stop_while_writing("run_log"):
        daily_sla_run(
            spark, data_dir, live_params, work_dir, endpoint=mailer.endpoint()
        )
    summary = daily_sla_run(
        spark, data_dir, live_params, work_dir, endpoint=mailer.endpoint()
    ).first()
    assert (summary.sent_count, summary.error_count, summary.run_mode) == (
        1,
        0,
        "PRODUCAO",
    )
    assert [call["to"] for call in mailer.calls()] == ["p@firm.example"]
    assert sorted(
        row["status"] for row in read_committed_rows(work_dir / "run_log")
    ) == ["enviado", "simulado"]


def test_completed_daily_run_retries_failures_only_when_requested(
    spark, mailer, tmp_path
):
    names = [{"partner_name": "accept"}, {"partner_name": "refuse"}]
    data_dir = write_tables(
        tmp_path / "tables",
        partner_registry=[
            row | name for row, name in zip(make_registry_rows("A", "B"), names)
        ],
        deliveries=[delivery(partner, date(2026, 7, 1)) for partner in "AB"],
    )

    live_params = replace(DEFAULT_PRODUCTION_RUN, simulate=False)

    def collect_report(part):
        return daily_run_report(
            spark,
            data_dir,
            live_params,
            tmp_path,
            endpoint=mailer.endpoint(),
            part=part,
        ).collect()

    def run_and_get_counts(healthy, retry_failed):
        endpoint = mailer.endpoint(healthy)
        summary_df = daily_sla_run(
            spark,
            data_dir,
            live_params,
            tmp_path,
            endpoint=endpoint,
            retry_failed=retry_failed,
        )
        return *summary_df.select("sent_count", "error_count").first(), len(
            mailer.calls()
        )

    assert run_and_get_counts(healthy=False, retry_failed=False) == (1, 1, 2)
    assert [row[-5:] for row in collect_report("report")] == [
        (flag, "PRODUCAO", 2, 1, 1) for flag in ("OK", "ERRO")
    ]
    assert collect_report("failures") == [("B", "Dados Pendentes - refuse", "HTTP 503")]
    assert run_and_get_counts(healthy=True, retry_failed=False) == (1, 1, 2)
    assert run_and_get_counts(healthy=True, retry_failed=True) == (2, 0, 3)
    assert [row.flag for row in collect_report("report")] == [
        "OK",
        "OK",
    ] and not collect_report("failures")


@pytest.mark.parametrize(
    ("status", "error"),
    [(202, None), (500, None), (302, "HTTP 302: the endpoint has moved")],
)
def test_post_builds_http_request_and_parses_response(monkeypatch, status, error):
    requests = []

    def fake_https_open(handler, request):
        requests.append(request)
        headers = Message()
        headers["Location"] = "https://elsewhere.invalid/"
        response = addinfourl(io.BytesIO(), headers, request.full_url, status)
        response.msg = "made up"
        return response

    monkeypatch.setattr(urllib.request.HTTPSHandler, "https_open", fake_https_open)
    assert Endpoint(URL).post('{"subject":"olá"}', "key")[1:3] == (status, error)
    (request,) = requests
    assert (request.method, request.full_url, request.timeout) == ("POST", URL, 30)
    assert request.data == '{"subject":"olá"}'.encode()
    assert request.get_header("Content-type").startswith("application/json")


def test_endpoint_loads_from_environment_and_hides_token(monkeypatch):
    assert Endpoint.from_environment() is None
    monkeypatch.setenv("WEBHOOK_URL", URL)
    assert Endpoint.from_environment().url == URL
    assert "made-up" not in repr(Endpoint.from_environment())
    with pytest.raises(ValueError, match="http"):
        Endpoint("file:///etc/hosts")
