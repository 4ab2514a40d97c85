"""Track the latest version of each received file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.operators.merges import FILE_KEYS, group_by_file
from duewatch.sources.schemas import (
    BIGINT,
    DELIVERIES_SCHEMA,
    INT,
    TEXT,
    TIMESTAMP,
    struct_of,
)
from duewatch.sources.store import AggregateTable
from duewatch.sources.tables import Tables
from duewatch.sources.workspace import resolve_work_dir
from duewatch.streaming.micro_batches import LiveTable, DeduplicationStore

_FILE_SCHEMA = struct_of(
    partner_id=TEXT,
    file_name=TEXT,
    versions=BIGINT,
    first_loaded_at=TIMESTAMP,
    last_loaded_at=TIMESTAMP,
    line_count=INT,
)


def stream_file_versions(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Track the version count and the latest version's line count for each partner and file name."""
    live_table = LiveFiles(spark, resolve_work_dir(spark, work_dir))
    live_table.follow(Tables(spark, data_dir), interval)
    return live_table.read()


class LiveFiles(LiveTable):
    """Maintain each file's latest state. Exact duplicates are not new versions, however late they arrive."""

    def __init__(self, spark: SparkSession, work_dir: str) -> None:
        super().__init__(f"{work_dir}/live_files")
        self._versions = DeduplicationStore(
            spark, f"{self.folder}/versions", DELIVERIES_SCHEMA, "loaded_at"
        )
        self._files = AggregateTable(
            spark, f"{self.folder}/files", _FILE_SCHEMA, _add_up
        )

    def source(self, tables: Tables) -> DataFrame:
        return tables.stream("deliveries").dropna(subset=FILE_KEYS)

    def absorb(self, batch_df: DataFrame, label: str) -> None:
        new_versions_df = self._versions.add(batch_df, label)
        self._files.apply_in_turn(
            _aggregate_by_file(new_versions_df, F.lit(1), "loaded_at", "loaded_at"),
            label,
        )

    def read(self) -> DataFrame:
        """Return one row per partner and file name."""
        return self._files.read()


def _aggregate_by_file(
    df: DataFrame, versions: Column, first_loaded_col: str, last_loaded_col: str
) -> DataFrame:
    files_df = group_by_file(df).agg(
        F.sum(versions).alias("versions"),
        F.min(first_loaded_col).alias("first_loaded_at"),
        F.max(last_loaded_col).alias("last_loaded_at"),
        F.max(F.struct(last_loaded_col, "line_count"))["line_count"].alias(
            "line_count"
        ),
    )
    return files_df.select(*_FILE_SCHEMA.names)


def _add_up(files: DataFrame) -> DataFrame:
    return _aggregate_by_file(
        files, F.col("versions"), "first_loaded_at", "last_loaded_at"
    )
