"""Tests for the dispatch reports and notice audits, using synthetic data and hand-computed results."""

from tests.support import (
    make_responses,
    july_at,
    delivery,
    july,
    make_notice,
    make_registry_rows,
    make_scheduled_run,
)

# Notice 1 was sent twice, 2 failed twice at the same timestamp, 3 was never attempted, and 4 is from a simulated run.
DISPATCH_TABLES = {
    "sla_runs": [
        make_scheduled_run(1),
        make_scheduled_run(2, simulate=True),
        make_scheduled_run(3, simulate=False),
    ],
    "notice_queue": [
        make_notice("A", 1, july_at(1, 8, 1), to_addr="a@x", cc_addr="", subject="one"),
        *[make_notice(None, 2, july_at(1, 8), subject="two", meta=None)] * 2,
        make_notice("C", 3, july_at(1, 8), original_to="", days_late=4),
        make_notice("D", 4, july_at(1, 8), run_id=2, cc_addr="c@x"),
    ],
    "dispatch_responses": 2
    * make_responses(
        (1, july_at(1, 8, 5), 399, None, 10),
        (1, july_at(1, 8, 6), 200, None, 29_999),
        (2, july_at(1, 9), 200, "mailbox full", 30_000),
        (2, july_at(1, 9), 400, None, -1),
        (99, july_at(1, 9), 200, None, 5),
    ),
}


def test_preview_returns_earliest_notice_per_run(expect):
    expected = [
        (1, 2, None, None, "two", None, None, 3),
        (2, 4, None, "c@x", None, None, None, 1),
    ]
    expect("notice_preview", expected, **DISPATCH_TABLES)


def test_json_roundtrip_distinguishes_null_from_empty_string(expect):
    expected = [
        (1, 1, "a@x", "", "one", None, None, True, "A", None, None, None, None),
        (2, 1, None, None, "two", None, None, False, None, None, None, None, None),
        (3, 1, None, None, None, None, None, True, "C", "", None, None, 4),
        (4, 2, None, "c@x", None, None, None, True, "D", None, None, None, None),
    ]
    expect("notice_json_roundtrip", expected, **DISPATCH_TABLES)


def test_reports_failed_dispatches_and_duplicate_sends(expect):
    expect(
        "failed_dispatches",
        [(2, "???", "two", 2, july_at(1, 9), july_at(1, 9), "HTTP 400")],
        **DISPATCH_TABLES,
    )
    expect(
        "duplicate_sends",
        [(1, 1, "A", "a@x", 2, july_at(1, 8, 5), july_at(1, 8, 6))],
        **DISPATCH_TABLES,
    )


def test_dispatch_totals_include_every_run(expect):
    counts = [
        (1, "PRODUCAO", 3, 1, 1, 1),
        (2, "SIMULACAO", 1, 1, 0, 0),
        (3, "PRODUCAO", 0, 0, 0, 0),
    ]
    expect(
        "dispatch_totals",
        [(run_id, july(1), *rest) for run_id, *rest in counts],
        **DISPATCH_TABLES,
    )


def test_dispatch_report_excludes_pending_notices(expect):
    expected = [
        (1, 1, "A", "a@x", None, "one", "enviado", "OK", "2026-07-01T08:06:00"),
        (
            2,
            1,
            "???",
            None,
            None,
            "two",
            "erro: HTTP 400",
            "ERRO",
            "2026-07-01T09:00:00",
        ),
        (4, 2, "D", None, "c@x", None, "simulado", "OK", None),
    ]
    expect("dispatch_report", expected, **DISPATCH_TABLES)


def test_timing_report_boundaries_are_inclusive(expect):
    expected = [
        (1, 3, 1, july_at(1, 8, 5), 4, 60_009, 29_999, 30_000, 1),
        (3, 0, 0, None, 0, 0, None, None, 0),
    ]
    expect("run_timing_report", expected, **DISPATCH_TABLES)


def test_response_at_exactly_one_hour_does_not_time_out(expect):
    responded_rows = [(1, "confirmed", 2, july_at(1, 8, 5)), (2, "failed", 2, None)]
    expect(
        "stream_dispatch_status",
        [*responded_rows, (3, "timed_out", 0, None), (4, "timed_out", 0, None)],
        **DISPATCH_TABLES,
    )


def test_outage_spans_midnight_and_ends_at_empty_window(expect):
    before_midnight = [(1, july_at(1, 23, 50), 500)] * 4 + [
        (2, july_at(1, 23, 59), 200)
    ]
    responses = make_responses(
        *before_midnight,
        (3, july_at(2, 0, 9, 59), None),
        *[(4, july_at(2, 0, 20), 500)] * 2,
    )
    expect(
        "endpoint_outages",
        [(july_at(1, 23, 50), july_at(2, 0, 10), 6, 5, 2)],
        dispatch_responses=responses,
    )


def test_flattens_audit_logs_and_flags_counter_mismatches(expect):
    entries = [
        {
            "status": "sem erro",
            "cc_addr": "",
            "logged_at": july_at(1).replace(microsecond=500_000),
        }
    ]
    entries += [{"status": "ERRO"}, None]
    common_fields = {"executed_at": july_at(1), "run_mode": "PRODUCAO", "sent_count": 0}
    logs = [
        {
            "log_id": 1,
            **common_fields,
            "total_payloads": None,
            "error_count": 1,
            "details": entries,
        },
        {
            "log_id": 2,
            **common_fields,
            "total_payloads": 0,
            "error_count": 0,
            "details": None,
        },
    ]
    expected_details = [
        ("sem erro", "ERRO", "2026-07-01T12:00:00.500000"),
        ("ERRO", "OK", None),
        (None, None, None),
    ]
    expected = [
        (1, position, "PRODUCAO", None, None, None, None, *detail)
        for position, detail in enumerate(expected_details, 1)
    ]
    expect("audit_log_report", expected, audit_logs=logs)
    expect(
        "audit_counter_check",
        [(1, 3, 0, 0, ["total_payloads", "error_count"])],
        audit_logs=logs,
    )


def test_response_time_counts_only_loads_after_notice(expect):
    expect(
        "notice_response_time",
        [
            (1, "A", july_at(6), 120.0, True),
            (2, "B", july_at(7), 143.5, False),
            (3, "C", None, None, False),
        ],
        notice_queue=[
            make_notice("A", 1, july_at(1)),
            make_notice("B", 2, july_at(1, 12, 30)),
            make_notice("C", 3, july_at(1)),
        ],
        deliveries=[
            delivery("A", july(1)),
            delivery("A", july(6)),
            delivery("B", july(7)),
        ],
    )


def test_classifies_fulfilment_of_requested_period(expect):
    invoices = [("A", 2), ("A", 2), ("A", 4), ("B", 3)]
    deliveries = [
        delivery("A", july(1), invoice_date=july(3)),
        delivery("B", july(3)),
        delivery("C", july(6)),
    ]
    deliveries += [
        delivery(partner, july(8), invoice_date=july(day)) for partner, day in invoices
    ]
    queue = [
        make_notice(partner, notice_id, july_at(day))
        for notice_id, (partner, day) in enumerate(zip("ABBC", (6, 5, 6, 6)))
    ]
    expected = [
        (0, "A", july(2), july(6), 3, 1, "partial"),
        (1, "B", july(4), july(5), 0, 0, "complete"),
        (2, "B", july(4), july(6), 1, 0, "none"),
    ]
    expect(
        "retroactive_fulfilment", expected, notice_queue=queue, deliveries=deliveries
    )


def test_classifies_unwarranted_notices_by_reason(expect):
    arrival_and_load_times = {
        "C": (10, july_at(15)),
        "D": (14, july_at(15, 12, 0, 1)),
        "E": (15, july_at(15, 13)),
        "F": (9, july_at(9)),
    }
    reasons = zip("ABCD", ("exempt", "skipped", "on_time", "load_delay"))
    expect(
        "unwarranted_notices",
        [
            (notice_id, partner, july(10), reason)
            for notice_id, (partner, reason) in enumerate(reasons)
        ],
        notice_queue=[
            make_notice(partner, notice_id, july_at(15))
            for notice_id, partner in enumerate("ABCDEF")
        ],
        deliveries=[
            delivery(partner, july(day), loaded_at=loaded_at)
            for partner, (day, loaded_at) in arrival_and_load_times.items()
        ],
        sla_exemptions=[{"partner_id": "A"}],
        run_skips=[
            {"run_date": july(day), "partner_id": partner}
            for partner, day in zip("ABF", (15, 15, 14))
        ],
    )


def test_escalation_requires_three_days_of_unanswered_production_notices(expect):
    timestamps = [july_at(1), july_at(2), july_at(2, 13), july_at(3), july_at(6)]
    queue = [
        make_notice("A", notice_id, timestamp)
        for notice_id, timestamp in enumerate(timestamps)
    ]
    queue += [
        make_notice(
            "B", 10 + day, july_at(day), send_mode="Teste" if day == 3 else None
        )
        for day in (1, 2, 3)
    ]
    tables = {
        "deliveries": [delivery("A", july(1))],
        "partner_registry": make_registry_rows("A", owner_name=" ana"),
    }
    expect(
        "notice_escalation",
        [("A", " ana", july_at(1), 3, july_at(2), july_at(6))],
        notice_queue=queue,
        **tables,
    )


def test_recipient_is_outdated_as_of_edit_timestamp(expect):
    base_edit = {"partner_id": "A", "field_name": "email_partner"}
    edits = [
        {**base_edit, "edit_id": day, "edited_at": july_at(day), "new_value": address}
        for day, address in ((2, "New@x"), (5, None))
    ]
    recipient_by_day = {1: "old@x", 2: " Old@x", 3: "NEW@x", 6: "old@x"}
    queue = [
        make_notice("A", day, july_at(day), original_to=address)
        for day, address in recipient_by_day.items()
    ]
    expect(
        "outdated_recipients",
        [(2, "A", "old@x", "new@x", 2, july_at(2))],
        notice_queue=queue,
        contact_edits=edits,
    )


def test_detects_notices_leaked_from_test_runs(expect):
    runs = [
        make_scheduled_run(1, send_mode="Teste", test_email=" QA@x"),
        make_scheduled_run(2, send_mode="Producao"),
    ]
    queue = [
        make_notice("A", 1, july_at(1), to_addr="qa@x; B@x", cc_addr="a@x;nan;b@x")
    ]
    queue += [
        make_notice("A", 2, july_at(1), to_addr="qa@X"),
        make_notice("A", 3, july_at(1), run_id=2, to_addr="a@x"),
    ]
    expect(
        "leaked_test_notices",
        [(1, 1, "Teste", ["a@x", "b@x"])],
        notice_queue=queue,
        sla_runs=runs,
    )


def test_coverage_uses_deliveries_loaded_as_of_start_of_day(expect):
    deliveries = [
        delivery(partner, july(day)) for partner, day in zip("ABC", (9, 9, 10))
    ]
    expect(
        "notice_coverage",
        [(july(14), 0, 0, None), (july(15), 2, 1, 0.5)],
        partner_registry=make_registry_rows(*"ABC"),
        deliveries=[*deliveries, delivery("B", july(14), loaded_at=july_at(15, 0))],
        notice_queue=[
            make_notice("B", 1, july_at(14)),
            make_notice("A", 2, july_at(15)),
            make_notice("C", 3, july_at(15)),
        ],
    )


def test_throttled_notice_does_not_reset_cooldown(expect):
    queue = [
        make_notice("A", notice_id, timestamp)
        for notice_id, timestamp in enumerate(
            (july_at(1), july_at(1), july_at(4, 11, 59, 59), july_at(4))
        )
    ]
    expected = [
        (0, "A", True, 0, 1),
        (1, "A", False, 0, 1),
        (2, "A", False, 0, 1),
        (3, "A", True, 3, 2),
    ]
    expect("notice_throttle", expected, notice_queue=queue)


def test_notice_accuracy_checks_recipients_and_days_late(expect):
    queue = [
        make_notice(
            "A", 1, july_at(9), original_to="P@x ", original_cc="e@x", days_late=4
        ),
        make_notice("A", 2, july_at(8)),
    ]
    queue += [
        make_notice("A", 3, july_at(13), original_cc="p@x;q@x;e@x", days_late=0),
        make_notice("unknown", 4, july_at(9)),
    ]
    expected = [
        (1, "A", ["q@x"], july(3), 4, 4, 0),
        (2, "A", ["e@x", "p@x", "q@x"], None, None, None, None),
        (3, "A", [], july(20), -1, 0, 1),
    ]
    deliveries = [
        delivery("A", july(3), loaded_at=july_at(9)),
        delivery("A", july(20), loaded_at=july_at(10)),
    ]
    registry = make_registry_rows(
        "A", email_partner="q@x; p@x", email_internal="nan", email_extra="E@x"
    )
    expect(
        "notice_accuracy",
        expected,
        notice_queue=queue,
        deliveries=deliveries,
        partner_registry=registry,
    )


def test_notice_effect_compares_recovery_with_and_without_notice(expect):
    """Both are late on July 9 and 10. A's July 14 load is in both recovery windows; B's July 15 load only in the second."""
    deliveries = [
        delivery(partner, july(day)) for partner, day in zip("ABAB", (3, 3, 14, 15))
    ]
    queue = [
        make_notice("A", 1, july_at(9)),
        make_notice("B", 2, july_at(9), send_mode="Teste"),
        make_notice("B", 3, july_at(10)),
    ]
    expect(
        "notice_effect",
        [(4, 1, 1, 1.0, 1, 0, 0.0), (5, 0, 0, None, 2, 2, 1.0)],
        partner_registry=make_registry_rows("A", "B"),
        deliveries=deliveries,
        notice_queue=queue,
        dispatch_responses=make_responses(
            (1, july_at(9), 200), (2, july_at(9), 200), (3, july_at(10), 400)
        ),
    )
