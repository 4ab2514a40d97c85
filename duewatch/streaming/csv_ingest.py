"""Streaming ingestion of CSV export lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.functions.columns import zero_if_null
from duewatch.sources.export_lines import LOADED, REJECTED, SKIPPED, ExportStore
from duewatch.sources.schemas import BIGINT, DATE, TEXT, struct_of
from duewatch.sources.store import AggregateTable
from duewatch.sources.tables import Tables
from duewatch.sources.workspace import resolve_work_dir
from duewatch.streaming.micro_batches import LiveTable

_OUTCOMES = (LOADED, REJECTED, SKIPPED)
_EXPORT_STATS_SCHEMA = struct_of(
    export_file=TEXT,
    loaded=BIGINT,
    rejected=BIGINT,
    skipped=BIGINT,
    total_lines=BIGINT,
    last_file_date=DATE,
)


def stream_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Append incoming export lines to a typed or quarantine table, and count each file's lines by outcome."""
    live_table = LiveExports(spark, resolve_work_dir(spark, work_dir))
    live_table.follow(Tables(spark, data_dir), interval)
    return live_table.read()


class LiveExports(LiveTable):
    """Maintain the loaded and rejected export `lines`, plus running statistics for each export file."""

    def __init__(self, spark: SparkSession, work_dir: str) -> None:
        super().__init__(f"{work_dir}/live_exports")
        self.lines = ExportStore(spark, f"{self.folder}/lines")
        self._accounts = AggregateTable(
            spark, f"{self.folder}/accounts", _EXPORT_STATS_SCHEMA, _add_up
        )

    def source(self, tables: Tables) -> DataFrame:
        return tables.stream("delivery_csv_lines")

    def absorb(self, batch_df: DataFrame, label: str) -> None:
        self._accounts.apply_in_turn(
            _aggregate_export_stats(self.lines.load_batch(batch_df, label)), label
        )

    def read(self) -> DataFrame:
        """Return one row of statistics per export file."""
        return self._accounts.read()


def _aggregate_export_stats(parsed_lines_df: DataFrame) -> DataFrame:
    return parsed_lines_df.groupBy("export_file").agg(
        *(
            F.count_if(F.col("outcome") == outcome).alias(outcome)
            for outcome in _OUTCOMES
        ),
        zero_if_null(F.sum("line_count")).alias("total_lines"),
        F.max("file_date").alias("last_file_date"),
    )


def _add_up(accounts: DataFrame) -> DataFrame:
    sum_exprs = (F.sum(name).alias(name) for name in (*_OUTCOMES, "total_lines"))
    return accounts.groupBy("export_file").agg(
        *sum_exprs, F.max("last_file_date").alias("last_file_date")
    )
