"""Micro-batch processing and cross-batch deduplication."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from duewatch.functions.clock import to_date, start_of_month
from duewatch.scale.joins import null_safe_join
from duewatch.sources.schemas import DATE, TEXT, struct_of
from duewatch.sources.small_frames import collect_distinct_dates
from duewatch.sources.store import AppendOnlyTable
from duewatch.sources.tables import Tables

_DATE_LAYOUT_COLUMNS = ("filed_month", "filed_day")


class LiveTable(ABC):
    """Base class for a persisted result maintained by a streaming query. It can be read while the query runs.

    Its tables share a directory with the query's checkpoint, and their commits are labelled with its batch
    IDs. To reprocess from scratch, use a new directory for both.
    """

    def __init__(self, base_dir: str) -> None:
        self.folder = base_dir

    @abstractmethod
    def source(self, tables: Tables) -> DataFrame:
        """Return the streaming DataFrame whose new and updated rows form the micro-batches."""

    @abstractmethod
    def absorb(self, batch_df: DataFrame, label: str) -> None:
        """Write a micro-batch's changes. A batch replayed after a restart has the same label."""

    def start(self, tables: Tables, interval: str | None = None) -> StreamingQuery:
        """Start the streaming query, or resume it from its checkpoint.

        With a trigger `interval` such as "1 minute", it runs until stopped. Otherwise it processes the
        files available at startup and then terminates.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.source(tables)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(
                lambda batch_df, batch_id: self.absorb(batch_df, f"batch_{batch_id}")
            )
            .trigger(**trigger)
            .start()
        )

    def follow(self, tables: Tables, interval: str | None = None) -> None:
        """Start the streaming query and block until it terminates."""
        query = self.start(tables, interval)
        try:
            query.awaitTermination()
        finally:
            query.stop()


class DeduplicationStore:
    """Store a stream's distinct rows, partitioned by month and clustered by day of `time_column`.

    Without a watermark, a streaming `dropDuplicates` would keep every row in the state store indefinitely
    and shuffle all duplicates of a row to one task. This class persists rows to a table instead, deduplicates
    before the shuffle, and compares each batch only with stored rows from the same dates. The table compacts
    its commits as it grows, so a 1,000x increase in batches adds at most 15 directories to a lookup.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, time_column: str
    ) -> None:
        self._columns = schema.names
        self._time_column = time_column
        table_schema = struct_of(
            schema, filed_by=TEXT, filed_day=DATE, filed_month=DATE
        )
        self._table = AppendOnlyTable(
            spark,
            path,
            table_schema,
            partition_by=["filed_month"],
            cluster_by=_DATE_LAYOUT_COLUMNS,
        )

    def add(self, batch_df: DataFrame, label: str) -> DataFrame:
        """Append and return the batch's previously unseen rows. A replayed batch returns the same result."""
        latest_label = self._table.newest_label()
        if latest_label != label:
            new_df = batch_df.select(*self._columns).distinct()
            if latest_label:
                existing_df = self.on_days(
                    collect_distinct_dates(batch_df, self._time_column)
                )
                new_df = null_safe_join(new_df, existing_df, self._columns, "left_anti")
            layout_cols = {
                "filed_month": start_of_month(self._time_column),
                "filed_day": to_date(self._time_column),
            }
            self._table.apply_in_turn(
                new_df.withColumns({"filed_by": F.lit(label), **layout_cols}), label
            )
        return (
            self._table.read_newest()
            .filter(F.col("filed_by") == label)
            .select(*self._columns)
        )

    def on_days(self, dates: Iterable[date]) -> DataFrame:
        """Read the rows for the given dates, pruning other months' partitions and skipping other days' pages."""
        dates = sorted(set(dates))
        partitions_df = self._table.read_partitions(
            sorted({day.replace(day=1) for day in dates})
        )
        return partitions_df.filter(F.col("filed_day").isin(dates)).select(
            *self._columns
        )
