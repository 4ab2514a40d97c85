"""Validate sketch estimates against exact counts, and model predictions against outcomes after the cutoff date."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from statistics import median

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from duewatch.operators import sketches
from duewatch.plans import estimates
from tests.support import assert_same_rows, delivery, sample_dir, write_tables

DAY = timedelta(days=1)


@pytest.fixture(params=["sample", "awkward", "empty"])
def case(request, spark, strained_spark, awkward_dir, empty_dir):
    """Return a (SparkSession, data directory) pair for each test dataset."""
    sample = (spark, sample_dir("sf0.01"))
    return {
        "sample": sample,
        "awkward": (strained_spark, awkward_dir),
        "empty": (spark, empty_dir),
    }[request.param]


def read_table_rows(data_dir, name="deliveries"):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def file_dates(rows):
    dates = defaultdict(set)
    for row in rows:
        if row["partner_id"] is not None and row["file_date"]:
            dates[row["partner_id"]].add(row["file_date"])
    return dates


def test_active_partner_counts_are_exact_within_sketch_capacity(case):
    dates = file_dates(read_table_rows(case[1])).values()
    rows = estimates.approx_active_partners(*case).collect()
    assert sorted(row.report_date for row in rows) == [
        date(2025, 12, 1) + offset * DAY for offset in range(227)
    ]
    for day, *estimated in rows:
        windows = (
            {day - offset * DAY for offset in range(length)} for length in (1, 7, 28)
        )
        assert estimated == [
            sum(not window.isdisjoint(partner_dates) for partner_dates in dates)
            for window in windows
        ]


def test_high_cardinality_active_partner_counts_are_within_tolerance_and_ignore_duplicates(
    spark,
):
    start = date(2026, 7, 1)
    day = F.date_add(F.lit(start), (F.col("id") % 3).cast("int"))
    df = spark.range(300_000).select(
        F.col("id").cast("string").alias("partner_id"), day.alias("file_date")
    )
    rows = sorted(
        sketches.estimate_active_senders(df, start, start + 2 * DAY).collect()
    )
    assert [row.active_7d for row in rows] == pytest.approx(
        [100_000, 200_000, 300_000], rel=0.05
    )
    assert_same_rows(
        sketches.estimate_active_senders(
            df.union(df).repartition(7), start, start + 2 * DAY
        ),
        rows,
    )


def test_quantiles_are_within_rank_error_bounds(case):
    groups = defaultdict(list)
    for row in read_table_rows(case[1]):
        month = row["loaded_at"].date().replace(day=1)
        if row["file_date"]:
            delay = row["loaded_at"] - datetime.combine(
                row["file_date"], datetime.min.time()
            )
            groups[month, "load_delay_seconds"].append(delay // timedelta(seconds=1))
        if row["line_count"] is not None:
            groups[month, "line_count"].append(row["line_count"])
    rows = estimates.approx_delay_quantiles(*case).collect()
    assert sorted(row[:2] for row in rows) == sorted(groups)
    for month, measure, count, *quantiles in rows:
        values = sorted(groups[month, measure])
        assert count == len(values) and quantiles == sorted(quantiles)
        for fraction, quantile in zip((0.5, 0.9, 0.99), quantiles):
            ranks = [rank for rank, value in enumerate(values, 1) if value == quantile]
            assert (
                min(abs(rank - fraction * count) for rank in ranks) <= 0.005 * count + 1
            )


def test_top_recipient_counts_are_within_error_bounds(case):
    counts = Counter()
    for notice in {
        row["notice_id"]: row for row in read_table_rows(case[1], "notice_queue")
    }.values():
        tokens = f"{notice['to_addr']};{notice['cc_addr']}".split(";")
        counts.update({token.strip().lower() for token in tokens if "@" in token})
    margin = 0.0025 * counts.total()
    reported = dict(estimates.approx_top_recipients(*case).collect())
    assert {address for address, count in counts.items() if count >= 2 * margin} <= set(
        reported
    )
    assert all(
        counts[address] >= margin >= abs(estimate - counts[address])
        for address, estimate in reported.items()
    )


def test_finds_top_recipients_when_cardinality_exceeds_sketch_capacity(strained_spark):
    row_id = F.col("id")
    mailbox = (
        F.when(row_id % 200 == 0, "busy")
        .when(row_id % 500 == 1, "quiet")
        .otherwise(row_id.cast("string"))
    )
    queue = strained_spark.range(200_000).select(
        row_id.alias("notice_id"),
        F.concat(mailbox, F.lit("@x.example")).alias("to_addr"),
        F.lit("").alias("cc_addr"),
        F.struct(F.lit("A").alias("partner_id")).alias("meta"),
    )
    assert dict(sketches.find_heavy_hitter_mailboxes(queue, 0.005).collect()) == {
        "busy@x.example": pytest.approx(1000, abs=200)
    }


def test_late_risk_scores_active_partners_with_actual_outcomes(case):
    rows = read_table_rows(case[1])
    as_of = date(2026, 6, 15)
    history = file_dates(row for row in rows if row["loaded_at"].date() < as_of)
    dates = file_dates(rows)
    active = [
        partner
        for partner, days in history.items()
        if any(as_of - 7 * DAY <= day < as_of for day in days)
    ]
    check_dates = [
        day
        for day in (as_of + offset * DAY for offset in range(16))
        if day.weekday() < 5
    ]

    def became_late(partner):
        return any(
            max(d for d in dates[partner] if d <= day)
            < np.busday_offset(day, -3).item()
            for day in check_dates
        )

    scored = estimates.late_risk_model(*case).collect()
    assert_same_rows(
        [(row.partner_id, row.became_late) for row in scored],
        [(p, became_late(p)) for p in active],
    )
    assert all(0 <= row.risk <= 1 for row in scored)


def test_late_risk_meets_auc_threshold_without_data_leakage(spark, tmp_path):
    scored = estimates.late_risk_model(spark, sample_dir("sf0.01")).toPandas()
    late_count = scored.became_late.sum()
    concordant_pairs = (
        scored.risk.rank()[scored.became_late].sum() - late_count * (late_count + 1) / 2
    )
    roc_auc = concordant_pairs / (late_count * (len(scored) - late_count))
    assert roc_auc >= 0.72

    history = [
        row
        for row in read_table_rows(sample_dir("sf0.01"))
        if row["loaded_at"] < datetime(2026, 6, 15)
    ]
    history_only_scores = estimates.late_risk_model(
        spark, write_tables(tmp_path, deliveries=history[::-1])
    )
    assert_same_rows(
        history_only_scores.select("partner_id", "risk"),
        zip(scored.partner_id, scored.risk),
    )


def test_forecast_covers_active_partners_with_exact_actuals(case):
    line_counts, active = defaultdict(list), set()
    for partner, _, _, day, line_count, _, loaded_at in {
        tuple(row.values()) for row in read_table_rows(case[1])
    }:
        if partner is not None and day and (line_count or 0) > 0:
            line_counts[partner, day].append(line_count)
            if (day.year, day.month) == (2026, 6) and loaded_at < datetime(2026, 7, 1):
                active.add(partner)
    keys = [(partner, date(2026, 7, day)) for partner in active for day in range(1, 15)]
    forecast = estimates.line_count_forecast(*case).collect()
    assert_same_rows(
        [(row.partner_id, row.forecast_date, row.actual_lines) for row in forecast],
        [
            (*key, float(median(line_counts[key])) if key in line_counts else None)
            for key in keys
        ],
    )
    assert all(0 < row.expected_lines < float("inf") for row in forecast)


def test_actual_line_counts_are_exact_medians_over_wide_value_ranges(
    strained_spark, tmp_path
):
    sizes_by_day = {
        1: [65_535, 65_536],
        2: [1, 2, 70_000, 2**31 - 1],
        3: [5, 70_000, 70_001, 70_001, 900_000],
        4: [size**3 for size in range(1, 301)],
    }
    rows = [delivery("A", date(2026, 6, 30), line_count=10)]
    for day, sizes in sizes_by_day.items():
        rows += [
            delivery("A", date(2026, 7, day), line_count=size, file_name=str(i))
            for i, size in enumerate(sizes)
        ]
    forecast = estimates.line_count_forecast(
        strained_spark, write_tables(tmp_path, deliveries=rows)
    )
    actual = forecast.select(F.day("forecast_date"), "actual_lines").dropna()
    assert_same_rows(
        actual,
        [(1, 65_535.5), (2, 35_001.0), (3, 70_001.0), (4, (150**3 + 151**3) / 2)],
    )


def test_forecast_meets_accuracy_threshold_without_data_leakage(spark, tmp_path):
    forecast = estimates.line_count_forecast(spark, sample_dir("sf0.01")).collect()
    assert (
        median(
            abs(row.expected_lines / row.actual_lines - 1)
            for row in forecast
            if row.actual_lines
        )
        <= 0.125
    )

    history = [
        row
        for row in read_table_rows(sample_dir("sf0.01"))
        if row["loaded_at"] < datetime(2026, 7, 1)
    ]
    history_only_forecast = estimates.line_count_forecast(
        spark, write_tables(tmp_path, deliveries=history[::-1])
    )
    assert_same_rows(
        history_only_forecast.drop("actual_lines"), [row[:3] for row in forecast]
    )


def test_cadence_counts_delivery_days_per_partner(case):
    expected = []
    for partner, days in file_dates(read_table_rows(case[1])).items():
        weekdays = [day.weekday() for day in days if day <= date(2026, 7, 15)]
        if len(weekdays) >= 10:
            expected.append(
                (
                    partner,
                    len(weekdays),
                    [weekdays.count(weekday) for weekday in range(7)],
                )
            )
    clustered = estimates.delivery_cadence_clusters(*case).collect()
    assert_same_rows([row[:3] for row in clustered], expected)
    assert {row.cluster_id for row in clustered} <= set(range(8))


def test_cadence_clusters_are_compact_and_deterministic_across_plans(
    spark, strained_spark
):
    rows = estimates.delivery_cadence_clusters(spark, sample_dir("sf0.01")).collect()
    profiles = np.array(
        [np.array(row.weekday_days) / row.delivery_days for row in rows]
    )
    clusters = np.array([row.cluster_id for row in rows])

    def inertia(points):
        return ((points - points.mean(axis=0)) ** 2).sum()

    assert sum(
        inertia(profiles[clusters == cluster]) for cluster in set(clusters)
    ) <= 0.35 * inertia(profiles)
    assert_same_rows(
        estimates.delivery_cadence_clusters(strained_spark, sample_dir("sf0.01")), rows
    )


def test_models_handle_identical_partner_histories(spark, tmp_path):
    days = [date(2026, 7, 15) - offset * DAY for offset in range(150)]
    rows = [delivery(partner, day, line_count=50) for partner in "AB" for day in days]
    data_dir = write_tables(tmp_path, deliveries=rows)
    assert {
        row.cluster_id
        for row in estimates.delivery_cadence_clusters(spark, data_dir).collect()
    } == {0}
    assert [
        row.risk < 0.1 for row in estimates.late_risk_model(spark, data_dir).collect()
    ] == [True, True]
    assert {
        row.expected_lines
        for row in estimates.line_count_forecast(spark, data_dir).collect()
    } == {50}
