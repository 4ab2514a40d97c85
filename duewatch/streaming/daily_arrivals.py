"""Streaming delivery counts by landing date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.functions.clock import to_date
from duewatch.functions.columns import zero_if_null
from duewatch.sources.schemas import BIGINT, DATE, TEXT, TIMESTAMP, struct_of
from duewatch.sources.store import AggregateTable
from duewatch.sources.tables import Tables
from duewatch.sources.workspace import resolve_work_dir
from duewatch.streaming.micro_batches import LiveTable, DeduplicationStore

_SENDER_DAY_SCHEMA = struct_of(file_date=DATE, partner_id=TEXT)
_SUM_COLUMNS = ("row_count", "senders", "total_lines", "late_rows")
_DAILY_COUNTS_SCHEMA = struct_of(
    file_date=DATE, **dict.fromkeys(_SUM_COLUMNS, BIGINT), last_loaded_at=TIMESTAMP
)


def stream_daily_arrivals(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally count files, distinct senders, lines and late-arriving rows per landing date."""
    live_table = LiveArrivals(spark, resolve_work_dir(spark, work_dir))
    live_table.follow(Tables(spark, data_dir), interval)
    return live_table.read()


class LiveArrivals(LiveTable):
    """Maintain daily counts, deduplicating senders across batches so each is counted once per date."""

    def __init__(self, spark: SparkSession, work_dir: str) -> None:
        super().__init__(f"{work_dir}/live_arrivals")
        self._senders = DeduplicationStore(
            spark, f"{self.folder}/senders", _SENDER_DAY_SCHEMA, "file_date"
        )
        self._days = AggregateTable(
            spark, f"{self.folder}/days", _DAILY_COUNTS_SCHEMA, _add_up
        )

    def source(self, tables: Tables) -> DataFrame:
        deliveries_df = tables.stream("deliveries").dropna(subset=["file_date"])
        return deliveries_df.select(
            "partner_id", "file_date", "line_count", "loaded_at"
        )

    def absorb(self, batch_df: DataFrame, label: str) -> None:
        new_senders_df = self._senders.add(
            batch_df.dropna(subset=["partner_id"]), label
        )
        file_counts_df = batch_df.select(
            "file_date",
            F.lit(1).alias("row_count"),
            F.col("line_count").alias("total_lines"),
            (to_date("loaded_at") > F.col("file_date")).cast("int").alias("late_rows"),
            F.col("loaded_at").alias("last_loaded_at"),
        )
        sender_counts_df = new_senders_df.select("file_date", F.lit(1).alias("senders"))
        self._days.apply_in_turn(
            _add_up(
                file_counts_df.unionByName(sender_counts_df, allowMissingColumns=True)
            ),
            label,
        )

    def read(self) -> DataFrame:
        """Return one row of counts per landing date."""
        return self._days.read()


def _add_up(parts: DataFrame) -> DataFrame:
    sum_exprs = (zero_if_null(F.sum(name)).alias(name) for name in _SUM_COLUMNS)
    return parts.groupBy("file_date").agg(
        *sum_exprs, F.max("last_loaded_at").alias("last_loaded_at")
    )
