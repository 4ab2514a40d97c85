"""Test that streaming results are independent of batch boundaries, arrival order and restarts."""

from datetime import date, datetime

import pytest
from duewatch.sources import store
from duewatch.sources.schemas import BIGINT, DATE, struct_of
from duewatch.sources.small_frames import create_literal_df
from duewatch.sources.tables import Tables
from duewatch.streaming.csv_ingest import LiveExports, stream_csv_ingest
from duewatch.streaming.micro_batches import DeduplicationStore
from duewatch.streaming.silence_alerts import LiveAlerts
from tests.support import add_rows, assert_same_rows, delivery, write_tables

STREAMED_TABLES = (
    "deliveries",
    "delivery_csv_lines",
    "notice_queue",
    "dispatch_responses",
)

# The table that each job writes last in a batch.
LAST_WRITES = {
    "stream_freshness": "branches",
    "stream_csv_ingest": "accounts",
    "stream_file_versions": "files",
    "stream_daily_arrivals": "days",
    "stream_silence_alerts": "alerts",
    "stream_dispatch_status": "outcomes",
}


def test_late_arriving_rows_update_split_and_retract_alerts_in_running_stream(
    spark, tmp_path
):
    def june(day):
        return date(2026, 6, day)

    def noon(day):
        return datetime(2026, 6, day, 12)

    def ingest_and_get_alerts(*days):
        add_rows(tmp_path, "deliveries", [delivery("A", june(day)) for day in days])
        query.processAllAvailable()
        return alerts.raised_by(june(30)).drop("partner_id")

    alerts = LiveAlerts(spark, str(tmp_path), sla_days=3)
    query = alerts.start(
        Tables(spark, write_tables(tmp_path)), interval="100 milliseconds"
    )
    open_alert = (june(19), june(25), None)
    try:
        assert_same_rows(
            ingest_and_get_alerts(1, 19), [(june(1), june(5), noon(19)), open_alert]
        )
        assert_same_rows(
            ingest_and_get_alerts(9),
            [(june(1), june(5), noon(9)), (june(9), june(15), noon(19)), open_alert],
        )
        assert_same_rows(
            ingest_and_get_alerts(5, 10), [(june(10), june(16), noon(19)), open_alert]
        )
    finally:
        query.stop()


def test_ingest_counts_match_stored_lines(spark, awkward_dir, tmp_path):
    reported_counts = (
        stream_csv_ingest(spark, awkward_dir, tmp_path)
        .groupBy()
        .sum("loaded", "rejected")
        .first()
    )
    lines = LiveExports(spark, str(tmp_path)).lines
    assert (
        lines.deliveries().count(),
        lines.quarantine().dropna().count(),
    ) == reported_counts


def test_deduplication_store_bounds_directory_reads_and_listings(
    spark, tmp_path, monkeypatch
):
    day = date(2026, 7, 1)
    schema = struct_of(day=DATE, number=BIGINT)
    dedup_store = DeduplicationStore(spark, str(tmp_path), schema, "day")
    listings = []
    matching_paths = store.matching_paths

    def spy_matching_paths(*args):
        listings.append(matching_paths(*args))
        return listings[-1]

    monkeypatch.setattr(store, "matching_paths", spy_matching_paths)
    for batch_id in range(50):
        batch_df = create_literal_df(
            spark, [(day, batch_id), (day, batch_id // 2)], schema
        ).coalesce(1)
        assert dedup_store.add(batch_df, f"batch_{batch_id}").collect() == [
            (day, batch_id)
        ]
        assert (
            len(
                {
                    path.rpartition("/")[0]
                    for path in dedup_store.on_days([day]).inputFiles()
                }
            )
            <= 8
        )
    assert max(map(len, listings)) == 1
    assert (
        dedup_store.on_days([day]).count() == 50
        and not dedup_store.on_days([date(2026, 6, 30)]).inputFiles()
    )
