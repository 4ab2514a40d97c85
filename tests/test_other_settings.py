"""Validate weekend run dates and thresholds not covered by the SQL files against a day-by-day reference."""

from collections import defaultdict
from datetime import date, timedelta

import pytest

from duewatch.params import RunParams, cutoff_date
from duewatch.plans import daily_check, notice_audits, trends
from duewatch.streaming.silence_alerts import stream_silence_alerts
from tests.awkward_tables import generate_edge_case_tables
from tests.support import assert_same_rows

TABLES = generate_edge_case_tables()
REGISTERED_IDS = {row["partner_id"] for row in TABLES["partner_registry"]}
MONITORED_IDS = REGISTERED_IDS - {row["partner_id"] for row in TABLES["sla_exemptions"]}

with_other_settings = pytest.mark.parametrize(
    "params",
    [
        RunParams(date(2026, 7, 11), 0),
        RunParams(date(2026, 7, 12), 5),
        RunParams(date(2026, 7, 6), 1),
    ],
    ids=["saturday-0", "sunday-5", "monday-1"],
)


def weekdays(start, end):
    days = (start + timedelta(days=offset) for offset in range((end - start).days + 1))
    return [day for day in days if day.weekday() < 5]


def values_by_partner(column, partners):
    values = defaultdict(set)
    for row in TABLES["deliveries"]:
        if row["partner_id"] in partners and row[column]:
            values[row["partner_id"]].add(row[column])
    return {
        partner: sorted(partner_values) for partner, partner_values in values.items()
    }


@with_other_settings
def test_daily_compliance_matches_reference(spark, awkward_dir, params):
    since = date(2026, 6, 6)
    partner_dates = values_by_partner("file_date", MONITORED_IDS).values()
    expected = []
    for day in weekdays(since, params.run_date):
        latest = [
            max(file_date for file_date in dates if file_date <= day)
            for dates in partner_dates
            if dates[0] <= day
        ]
        late_count = sum(
            file_date < cutoff_date(day, params.sla_days) for file_date in latest
        )
        expected.append((day, len(latest), latest.count(day), late_count))
    assert_same_rows(
        trends.daily_compliance(spark, awkward_dir, params, since).drop("late_share"),
        expected,
    )


@with_other_settings
def test_late_episodes_match_reference(spark, awkward_dir, params):
    expected = []
    for partner, dates in values_by_partner("file_date", REGISTERED_IDS).items():
        dates = [file_date for file_date in dates if file_date <= params.run_date]
        for file_date, next_date in zip(dates, [*dates[1:], None]):
            gap_days = weekdays(
                file_date + timedelta(days=1),
                next_date - timedelta(days=1) if next_date else params.run_date,
            )
            if late_days := gap_days[params.sla_days :]:
                expected.append(
                    (
                        partner,
                        file_date,
                        late_days[0],
                        late_days[-1],
                        len(late_days),
                        next_date,
                    )
                )
    assert_same_rows(trends.late_episodes(spark, awkward_dir, params), expected)


@with_other_settings
def test_sla_sensitivity_matches_daily_check(spark, awkward_dir, params):
    late_ids = [
        row.partner_id
        for row in daily_check.late_partners(spark, awkward_dir, params).collect()
    ]
    sensitivity_rows = daily_check.sla_sensitivity(spark, awkward_dir, params).collect()
    assert (
        params.sla_days,
        params.cutoff,
        len(late_ids),
        len(set(late_ids)),
    ) in sensitivity_rows


@with_other_settings
def test_silence_alerts_match_reference(spark, awkward_dir, params):
    expected = []
    for partner, loads in values_by_partner("loaded_at", MONITORED_IDS).items():
        for load, next_load in zip(loads, [*loads[1:], None]):
            due_date = weekdays(
                load.date() + timedelta(days=1), load.date() + timedelta(days=14)
            )[params.sla_days]
            if due_date <= params.run_date and (
                next_load is None or next_load.date() > due_date
            ):
                expected.append((partner, load.date(), due_date, next_load))
    assert_same_rows(stream_silence_alerts(spark, awkward_dir, params), expected)


def test_notice_throttle_with_short_cooldown_matches_across_execution_strategies(
    spark, strained_spark, awkward_dir
):
    sequential_df = notice_audits.notice_throttle(spark, awkward_dir, rest_hours=1)
    assert_same_rows(
        notice_audits.notice_throttle(strained_spark, awkward_dir, rest_hours=1),
        sequential_df,
    )
