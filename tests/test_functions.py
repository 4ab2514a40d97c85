from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from duewatch.functions import business_days, clock, text
from duewatch.params import RunParams, cutoff_date
from duewatch.sources.schemas import DATE, INT, TEXT, TIMESTAMP, struct_of
from duewatch.sources.small_frames import create_literal_df

DAY = timedelta(days=1)
DAYS = [
    start + offset * DAY
    for start in (date(1969, 12, 20), date(2026, 7, 1))
    for offset in range(21)
]


def count_weekdays(start, end, holidays=()):
    days = (start + offset * DAY for offset in range((end - start).days + 1))
    return sum(day.weekday() < 5 and day not in holidays for day in days)


def add_weekdays(day, count):
    step = DAY if count >= 0 else -DAY
    for _ in range(abs(count)):
        day += step
        while day.weekday() > 4:
            day += step
    while day.weekday() > 4:
        day += DAY
    return day


def evaluate_expression(spark, data_type, values, expression):
    df = create_literal_df(
        spark, [(value,) for value in values], struct_of(value=data_type)
    )
    return [row[0] for row in df.select(expression).collect()]


def test_weekday_offsets_match_reference_implementation(spark):
    cases = create_literal_df(
        spark,
        [(day, n) for day in DAYS for n in (*range(13), 260)],
        struct_of(day=DATE, n=INT),
    )
    sub_expr = business_days.subtract_weekdays("day", F.col("n"))
    add_expr = business_days.add_weekdays("day", F.col("n") + 1)
    for day, n, earlier, later in cases.select("*", sub_expr, add_expr).collect():
        assert earlier == add_weekdays(day, -n) == cutoff_date(day, n)
        assert later == add_weekdays(day, n + 1)


def test_weekday_counts_match_reference_implementation(spark):
    holidays = [
        date(2026, 7, 13),
        date(2026, 7, 13),
        date(2026, 7, 5),
        date(2026, 7, 3),
    ]
    pairs = [(day, day + offset * DAY) for day in DAYS for offset in range(-3, 18)]
    counts = create_literal_df(spark, pairs, struct_of(a=DATE, b=DATE)).select(
        "*",
        business_days.days_late("a", "b"),
        business_days.days_late("a", "b", holidays),
        F.array(
            business_days.count_business_days("a", "b"),
            business_days.count_weekdays_after("a", "b"),
            business_days.count_weekdays_between("a", "b"),
        ),
    )
    for a, b, days_late, days_late_with_holidays, weekday_counts in counts.collect():
        assert days_late == count_weekdays(a, b) - 1
        assert days_late_with_holidays == count_weekdays(a, b, holidays) - 1
        if a < b:
            assert weekday_counts == [
                count_weekdays(a, b),
                count_weekdays(a + DAY, b),
                count_weekdays(a + DAY, b - DAY),
            ]


def test_cutoff_date_skips_holidays():
    assert cutoff_date(date(2026, 7, 15), 3, [date(2026, 7, 13)]) == date(2026, 7, 9)


def test_clock_ignores_daylight_saving_time(strained_spark):
    timestamps = [
        datetime(2026, 3, 8, 2, 30),
        datetime(2026, 3, 8, 4, 0, 1, 500000),
        None,
    ]

    def evaluate(expression):
        return evaluate_expression(strained_spark, TIMESTAMP, timestamps, expression)

    assert evaluate(clock.format_iso_timestamp("value")) == [
        "2026-03-08T02:30:00",
        "2026-03-08T04:00:01.500000",
        None,
    ]
    assert evaluate(clock.format_timestamp("value")) == [
        "08/03/2026 02:30:00",
        "08/03/2026 04:00:01",
        None,
    ]
    assert evaluate(clock.whole_seconds_since(date(2026, 3, 9), "value")) == [
        -77400,
        -71999,
        None,
    ]
    assert evaluate(
        clock.hours_between(clock.start_of_day(date(2026, 3, 8)), "value")
    ) == [2.5, 14401.5 / 3600, None]
    assert evaluate(clock.from_epoch_minutes(clock.to_epoch_minutes("value"))) == [
        timestamps[0],
        datetime(2026, 3, 8, 4),
        None,
    ]


def test_strip_removes_only_leading_and_trailing_unicode_whitespace(spark):
    separators = set("\x1c\x1d\x1e\x1f")
    spaces = "".join(
        sorted(
            {chr(code) for code in range(0x3001) if chr(code).isspace()} - separators
        )
    )
    zero_width = chr(0x200B)
    values = [f"{spaces}a{spaces}b{spaces}", spaces, zero_width, None]
    assert evaluate_expression(spark, TEXT, values, text.strip("value")) == [
        f"a{spaces}b",
        "",
        zero_width,
        None,
    ]


def test_tax_id_validation_and_normalization(spark):
    ids = ["01234567000110", "1.234.567/0001-10", "1" * 15, "none", None]
    assert evaluate_expression(spark, TEXT, ids, text.is_valid_tax_id("value")) == [
        True,
        False,
        False,
        False,
        False,
    ]
    assert evaluate_expression(spark, TEXT, ids, text.normalize_tax_id("value")) == [
        ids[0],
        ids[0],
        None,
        None,
        None,
    ]


@pytest.mark.parametrize(
    "setting",
    [
        {"send_mode": "teste"},
        {"send_mode": "Producao "},
        {"send_mode": None},
        {"sla_days": -1},
        {"sla_days": 261},
        {"sla_days": 2.5},
        {"test_email": None},
        {"simulate": None},
        {"skip_ids": "D07"},
        {"run_name": "../other"},
        {"run_date": "2026-07-15"},
    ],
    ids=str,
)
def test_run_params_rejects_invalid_settings(setting):
    with pytest.raises(ValueError, match=next(iter(setting))):
        RunParams(**{"run_date": date(2026, 7, 15), **setting})
