"""Join the notice stream with the email webhook's response stream."""

from __future__ import annotations

from datetime import timedelta
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.functions.columns import first_matching_label
from duewatch.operators.dispatch import succeeded
from duewatch.scale.joins import salted_join
from duewatch.scale.skew import find_heavy_keys
from duewatch.sources.schemas import BIGINT, BOOLEAN, INT, TEXT, TIMESTAMP, struct_of
from duewatch.sources.small_frames import collect_distinct_dates
from duewatch.sources.store import KeyedTable
from duewatch.sources.tables import Tables
from duewatch.sources.workspace import resolve_work_dir
from duewatch.streaming.micro_batches import LiveTable, DeduplicationStore

# An event is either the creation of a notice (null `response_id`) or a response to it.
_EVENT_SCHEMA = struct_of(
    notice_id=BIGINT, happened_at=TIMESTAMP, response_id=BIGINT, succeeded=BOOLEAN
)
_OUTCOME_SCHEMA = struct_of(
    notice_id=BIGINT, outcome=TEXT, attempts=INT, confirmed_at=TIMESTAMP
)


def stream_dispatch_status(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    interval: str | None = None,
    wait_minutes: int = 60,
) -> DataFrame:
    """Classify each notice as confirmed, failed or timed out based on its responses within `wait_minutes`."""
    live_table = LiveOutcomes(spark, resolve_work_dir(spark, work_dir), wait_minutes)
    live_table.follow(Tables(spark, data_dir), interval)
    return live_table.read()


class LiveOutcomes(LiveTable):
    """Maintain the dispatch outcome of each notice.

    Notices and responses may arrive out of order and arbitrarily late. Each batch recomputes the outcomes
    of the affected notices from the stored events on and around the batch's event dates.
    """

    def __init__(self, spark: SparkSession, work_dir: str, wait_minutes: int) -> None:
        super().__init__(f"{work_dir}/live_dispatch_{wait_minutes}_minutes")
        self._events = DeduplicationStore(
            spark, f"{self.folder}/events", _EVENT_SCHEMA, "happened_at"
        )
        self._outcomes = KeyedTable(
            spark, f"{self.folder}/outcomes", _OUTCOME_SCHEMA, ["notice_id"]
        )
        self._wait_minutes = wait_minutes

    def source(self, tables: Tables) -> DataFrame:
        notices_df = tables.stream("notice_queue").select(
            "notice_id", F.col("created_at").alias("happened_at")
        )
        responses_df = tables.stream("dispatch_responses").select(
            "notice_id",
            F.col("responded_at").alias("happened_at"),
            "response_id",
            succeeded().alias("succeeded"),
        )
        return notices_df.unionByName(responses_df, allowMissingColumns=True)

    def absorb(self, batch_df: DataFrame, label: str) -> None:
        new_events_df = self._events.add(batch_df, label)
        wait_days = ceil(timedelta(minutes=self._wait_minutes) / timedelta(days=1))
        offsets = [timedelta(days=days) for days in range(wait_days + 1)]
        notice_dates = {
            day - offset
            for day in collect_distinct_dates(new_events_df, "happened_at")
            for offset in offsets
        }
        response_dates = {day + offset for day in notice_dates for offset in offsets}

        notice_events_df = self._events.on_days(notice_dates).filter(
            F.col("response_id").isNull()
        )
        affected_df = notice_events_df.join(
            new_events_df.select("notice_id").distinct(), "notice_id", "left_semi"
        )
        responses_df = self._events.on_days(response_dates).filter(
            F.col("response_id").isNotNull()
        )
        self._outcomes.apply_in_turn(
            _outcomes(affected_df, responses_df, self._wait_minutes), label
        )

    def read(self) -> DataFrame:
        """Return one outcome row per notice."""
        return self._outcomes.read()


def _outcomes(
    notice_events_df: DataFrame, responses_df: DataFrame, wait_minutes: int
) -> DataFrame:
    notices_df = notice_events_df.select(
        "notice_id", F.col("happened_at").alias("created_at")
    )
    deadline = F.col("created_at") + F.make_dt_interval(mins=F.lit(wait_minutes))
    joined_df = salted_join(
        responses_df,
        notices_df,
        "notice_id",
        "inner",
        find_heavy_keys("notice_id", responses_df),
    )
    on_time_df = joined_df.filter(
        F.col("happened_at").between(F.col("created_at"), deadline)
    )
    attempts_df = (
        on_time_df.unionByName(notices_df, allowMissingColumns=True)
        .groupBy("notice_id")
        .agg(
            F.count("response_id").cast("int").alias("attempts"),
            F.min(F.when(F.col("succeeded"), F.col("happened_at"))).alias(
                "confirmed_at"
            ),
        )
    )
    outcome_conditions = {
        "confirmed": F.col("confirmed_at").isNotNull(),
        "failed": F.col("attempts") > 0,
    }
    return attempts_df.withColumn(
        "outcome", first_matching_label(outcome_conditions, "timed_out")
    )
