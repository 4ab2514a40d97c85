"""Test the daily check views and the reports on synthetic data with hand-calculated expected results.

The run date is Wednesday, July 15, so the cutoff is Friday, July 10 and a file dated July 9 is 4 weekdays late.
"""

from datetime import date, timedelta

from duewatch.sources.export_lines import HEADER
from tests.support import (
    july_at,
    delivery,
    july,
    make_registry_rows,
    make_scheduled_run,
)

JUNE = date(2026, 6, 1)
JUNE_WEEKDAYS = [
    day
    for day in (JUNE + timedelta(days=offset) for offset in range(30))
    if day.weekday() < 5
]

# A is late under an old tax id and on the cutoff under its new one. B is exempt and C is skipped, both past the cutoff.
# D has only an undated file and E has no files. "a" is not registered.
PARTNER_TABLES = {
    "partner_registry": make_registry_rows(*"ABCDE"),
    "deliveries": [
        *[
            delivery(
                "A", july(9), tax_id="old", invoice_date=july(2), line_count=2**31 - 1
            )
        ]
        * 2,
        delivery("A", july(8), tax_id="old", invoice_date=july(7), line_count=-1),
        delivery("A", july(10), tax_id="new"),
        delivery("B", july(9)),
        delivery("C", july(4)),
        {"partner_id": "D", "loaded_at": july_at(1)},
        delivery("a", july(15)),
        delivery(None, july(15)),
    ],
    "sla_exemptions": [
        {"partner_id": "B", "reason": reason}
        for reason in ("weekly", "Closed", "weekly", None)
    ],
    "run_skips": [
        {
            "run_date": july(14 if id_ == "A" else 15),
            "partner_id": id_,
            "reason": "audit",
        }
        for id_ in "ABC"
    ],
}
LINES = 2**32 - 3


def test_latest_delivery(expect):
    expected = [
        ("C", None, None, july(4), None, 1),
        ("A", "old", july(7), july(9), LINES, 2),
        ("B", None, None, july(9), None, 3),
        ("A", "new", None, july(10), None, 4),
        ("D", None, None, None, None, 5),
    ]
    expect("latest_delivery", expected, **PARTNER_TABLES)


def test_consolidated_view(expect):
    expected = [
        (1, "A", "old", None, "07/07/2026", "09/07/2026", LINES),
        (1, "A", "new", None, None, "10/07/2026", 0),
        (2, "B", None, None, None, "09/07/2026", 0),
        (3, "C", None, None, None, "04/07/2026", 0),
        (4, "D", None, None, None, None, 0),
        (5, "E", None, None, None, None, 0),
    ]
    expect("consolidated_view", expected, **PARTNER_TABLES)


def test_sla_summary_breaks_down_on_time_count(expect):
    expect("sla_summary", [(july(15), july(10), 6, 4, 2, 1, 2)], **PARTNER_TABLES)


def test_dormant_branch(expect):
    expect(
        "dormant_branch_notices",
        [(1, "A", "old", july(9), "new", july(10))],
        **PARTNER_TABLES
    )


def test_never_delivered(expect):
    expected = [
        (4, "D", None, None, 1, "no_dated_delivery"),
        (5, "E", None, None, 0, "no_deliveries"),
    ]
    expect("never_delivered", expected, **PARTNER_TABLES)


def test_exemption_takes_precedence_over_skip(expect):
    expect(
        "exempt_past_cutoff",
        [("B", None, july(9), 4, ["Closed", "weekly"])],
        **PARTNER_TABLES
    )
    expect(
        "skipped_past_cutoff", [("C", None, july(4), 7, ["audit"])], **PARTNER_TABLES
    )


def test_stream_freshness(expect):
    expected = [
        ("A", "old", july(9), july_at(9), LINES, True),
        ("A", "new", july(10), july_at(10), 0, False),
        ("B", None, july(9), july_at(9), 0, False),
        ("C", None, july(4), july_at(4), 0, True),
        ("D", None, None, july_at(1), 0, False),
    ]
    expect("stream_freshness", expected, **PARTNER_TABLES)


def test_deliveries_split_into_registered_and_unregistered(expect):
    files = [delivery(sender, july(1)) for sender in ("A", "A", "a", "A ", None)]
    tables = {"deliveries": files, "partner_registry": make_registry_rows("A", "A")}
    common_values = (july(1), None, None, july_at(1))
    expect("registered_deliveries", [("A", None, None, *common_values)] * 2, **tables)
    expect(
        "unregistered_deliveries",
        [(sender, None, None, *common_values) for sender in ("a", "A ", None)],
        **tables
    )


def test_sla_check_on_csv_exports(expect):
    raw_lines = [
        HEADER,
        "A,007,,2026-07-09,5,a",
        "A,007,,2026-07-09,5,a",
        "A,007,,2026-07-15,x,a",
        "B,,,2026-07-10,,b",
    ]
    lines = [
        {"line_id": line_id, "export_file": "e", "raw_line": text}
        for line_id, text in enumerate(raw_lines)
    ]
    tables = {
        "delivery_csv_lines": lines,
        "partner_registry": make_registry_rows("A", "B"),
    }
    expect("late_partners_from_csv", [(1, "A", "007", july(9), 10, 4)], **tables)
    expect("stream_csv_ingest", [("e", 3, 1, 1, 10, july(10))], **tables)


def test_duplicate_holiday_shifts_cutoff_once(expect):
    expect(
        "holiday_aware_late_partners",
        [(1, "A", None, july(8), july(9), 4)],
        partner_registry=make_registry_rows("A", "B"),
        deliveries=[delivery("A", july(8)), delivery("B", july(9))],
        holiday_calendar=[{"holiday_date": july(day)} for day in (11, 13, 13)],
    )


def test_agreed_sla_uses_largest_valid_limit(expect):
    limits = [("A", 2), ("A", 5), ("A", 261), ("B", 5), ("C", 0), ("D", 1)]
    expect(
        "agreed_sla_breaches",
        [("A", 5, july(8), july(8), False, None), ("B", 5, july(8), july(7), True, 6)]
        + [("D", 1, july(14), None, False, None)],
        partner_registry=make_registry_rows(*"ABCD"),
        sla_exemptions=[
            {"partner_id": partner, "agreed_days": days} for partner, days in limits
        ],
        deliveries=[delivery("A", july(8)), delivery("B", july(7))],
    )


def test_stale_content_requires_lag_above_limit(expect):
    days = {"A": (10, 6), "B": (10, 7), "C": (9, 1), "D": (16, 1)}
    files = [
        delivery(id_, july(file_day), invoice_date=july(invoice_day))
        for id_, (file_day, invoice_day) in days.items()
    ]
    expected = [("A", july(10), july(6), 4)]
    expect(
        "stale_content_partners",
        expected,
        deliveries=files,
        partner_registry=make_registry_rows(*days),
    )


def test_lateness_rules_at_boundary_dates(expect):
    results_by_day = {
        9: ("late", "late", "late", True),
        10: ("on_time", "late", "late", False),
        12: ("on_time", "on_time", "neither", False),
        13: ("on_time", "on_time", "on_time", True),
    }
    files = [delivery("A", july(day), tax_id=str(day)) for day in results_by_day]
    expected = [
        ("A", str(day), july(day), *results) for day, results in results_by_day.items()
    ]
    expect(
        "lateness_rule_comparison",
        expected,
        deliveries=files,
        partner_registry=make_registry_rows("A"),
    )


def test_run_parameter_validation(expect):
    runs = [
        make_scheduled_run(1, run_date=july(12), sla_days=3, send_mode="Producao"),
        make_scheduled_run(2, run_date=july(11), sla_days=0, send_mode="Teste"),
        make_scheduled_run(3, sla_days=261, send_mode="Teste"),
        make_scheduled_run(4, send_mode="teste"),
    ]
    expected = [
        (1, "ok", july(8), "08/07/2026", "Sunday"),
        (2, "no_test_address", july(13), "13/07/2026", "Saturday"),
        (3, "bad_limit", None, None, "Wednesday"),
        (4, "bad_mode", None, None, "Wednesday"),
    ]
    expect(
        "run_parameter_check",
        [(*row, "01/07/2026 08:00:00") for row in expected],
        sla_runs=runs,
    )


def test_status_changes_within_a_week(expect):
    files = [
        delivery(partner, july(day))
        for partner, day in zip("ABBCDD", (3, 2, 10, 2, 3, 10))
    ]
    expected = [
        ("A", july(3), july(3), "newly_late"),
        ("B", july(2), july(10), "recovered"),
    ]
    expected.append(("C", july(2), july(2), "still_late"))
    expect(
        "late_status_changes",
        expected,
        deliveries=files,
        partner_registry=make_registry_rows(*"ABCD"),
    )


def test_delivery_gap_spans_weekends_and_holidays(expect):
    expect(
        "missing_delivery_days",
        [("A", july(7), july(7)), ("A", july(10), july(10)), ("A", july(14), july(10))],
        partner_registry=make_registry_rows("A"),
        deliveries=[
            delivery("A", july(6)),
            delivery("A", july(9), invoice_date=july(8)),
        ],
        holiday_calendar=[{"holiday_date": july(13)}],
    )


def test_adaptive_sla_proposal_requires_ten_gaps(expect):
    """A has ten gaps: eight of 0 weekdays, one of 3 and one of 4. B has only nine gaps."""
    days = [JUNE_WEEKDAYS[i] for i in (*range(9), 12, 17)]
    files = [delivery("A", day) for day in days] + [
        delivery("B", day) for day in days[1:]
    ]
    expect(
        "adaptive_sla_proposal",
        [("A", 10, 3, 4, 2, 1)],
        deliveries=files,
        partner_registry=make_registry_rows("A", "B"),
    )


def test_recovery_survival_treats_open_gaps_as_censored(expect):
    """The closed delivery gaps last 1, 1 and 3 weekdays, and an open gap has lasted 5."""
    files = [
        delivery(partner, july(day)) for partner, day in zip("AAABB", (9, 10, 15, 7, 8))
    ]
    expect("recovery_survival", [(1, 4, 2, 0.5), (3, 2, 1, 0.25)], deliveries=files)


def test_owner_scorecard_and_internal_contact_digest(expect):
    owner_analyst_pairs = zip(
        (" ana", "ANA", "", "Bia", "Caio"), ("D@hq", "d@hq ", "nan", "d@hq", "d@hq")
    )
    contacts = [
        {"owner_name": owner, "email_internal": analyst}
        for owner, analyst in owner_analyst_pairs
    ]
    tables = {
        "partner_registry": [
            row | contact
            for row, contact in zip(make_registry_rows(*"ABCDE"), contacts)
        ],
        "deliveries": [
            delivery(partner, july(day)) for partner, day in zip("ABCD", (9, 10, 8, 7))
        ],
        "sla_exemptions": [{"partner_id": "E"}],
    }
    owner_rows = [
        (None, 1, 0, 0, 1, 5, 1.0, 1),
        ("BIA", 1, 0, 0, 1, 6, 1.0, 1),
        ("ANA", 2, 0, 0, 1, 4, 0.5, 3),
    ]
    expect(
        "owner_scorecard", [*owner_rows, ("CAIO", 1, 1, 1, 0, None, 0.0, 4)], **tables
    )
    expect(
        "internal_contact_digest",
        [("d@hq", 2, 10, ["D", "A"]), (None, 1, 5, ["C"])],
        **tables
    )


def test_monthly_scorecard_and_volume_rollup(expect):
    files = [delivery("A", JUNE, line_count=10)] * 2 + [
        delivery("A", july(4), line_count=5)
    ]
    files += [
        delivery("A", july(15), line_count=-1),
        delivery("A", july(16), line_count=7),
    ]
    tables = {
        "deliveries": files,
        "partner_registry": make_registry_rows("A", "A", owner_name="ana"),
    }
    scorecard_rows = [
        ("A", JUNE, 1, 1, 1 / 22, 10, None),
        ("A", july(1), 2, 1, 1 / 11, 5, 0.5),
    ]
    expect("partner_monthly_scorecard", scorecard_rows, **tables)
    monthly_totals = [(JUNE, 2, 1, 20), (july(1), 3, 1, 11)]
    rollup_rows = [
        (grain, owner, *row)
        for grain, owner in (("owner_month", "ANA"), ("month", None))
        for row in monthly_totals
    ]
    rollup_rows += [("owner", "ANA", None, 5, 1, 31), ("total", None, None, 5, 1, 31)]
    expect("delivery_volume_rollup", rollup_rows, **tables)


def test_volume_anomaly_requires_over_4x_deviation_and_ten_days_of_history(expect):
    line_counts = [*[100] * 9, 9000, 400, 401, 25, 24]
    files = [
        delivery("A", day, line_count=count)
        for day, count in zip(JUNE_WEEKDAYS, line_counts)
    ]
    expected = [
        ("A", JUNE_WEEKDAYS[11], 401, 100.0, "high"),
        ("A", JUNE_WEEKDAYS[13], 24, 100.0, "low"),
    ]
    expect(
        "volume_anomalies",
        expected,
        deliveries=[*files, *files, delivery("A", july(4), line_count=1)],
    )


def test_missing_volume_uses_28_day_lookback(expect):
    line_counts = {date(2026, 6, 11): 1000, date(2026, 6, 12): 30, july(9): 9}
    files = [
        delivery("A", day, line_count=count) for day, count in line_counts.items()
    ] * 2
    files += [
        delivery("B", july(8), line_count=28),
        delivery("C", july(9), line_count=-1),
        delivery("D", july(10)),
    ]
    expected = [
        ("A", july(9), 39, 4, 7, 1),
        ("B", july(8), 28, 5, 7, 1),
        ("C", july(9), 0, 4, 0, 3),
    ]
    expect(
        "missing_volume_estimate",
        expected,
        deliveries=files,
        partner_registry=make_registry_rows(*"ABCD"),
    )


def test_stream_file_versions_and_daily_arrivals(expect):
    versions = [
        (9, july_at(1)),
        (9, july_at(1)),
        (None, july_at(2, 0)),
        (3, july_at(2, 0)),
    ]
    files = [
        delivery("A", july(1), file_name="a", line_count=count, loaded_at=ts)
        for count, ts in versions
    ]
    files.append(delivery(None, july(1), file_name="a"))
    expect(
        "stream_file_versions",
        [("A", "a", 3, july_at(1), july_at(2, 0), 3)],
        deliveries=files,
    )
    expect(
        "stream_daily_arrivals",
        [(july(1), 5, 1, 21, 2, july_at(2, 0))],
        deliveries=files,
    )


def test_replay_with_far_future_start_time_includes_all_loads(expect):
    start_times = {1: july_at(14, 8), 2: july_at(14).replace(year=9000)}
    expect(
        "run_replay",
        [(1, "A", None, july(1), 9), (2, "A", None, july(2), 8)],
        sla_runs=[
            make_scheduled_run(id_, run_date=july(14), started_at=ts, sla_days=3)
            for id_, ts in start_times.items()
        ],
        deliveries=[
            delivery("A", july(1)),
            delivery("A", july(2), loaded_at=july_at(20)),
        ],
        partner_registry=make_registry_rows("A"),
    )
