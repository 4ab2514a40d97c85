"""Incremental ingestion: find the rows of a file-based source that the target table has not ingested yet.

A timestamp watermark is not sufficient because rows can arrive out of order. Instead, the target
keeps a manifest of the source files it has ingested.
"""

from __future__ import annotations

from collections import defaultdict
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.functions.clock import start_of_day
from duewatch.sources.schemas import BIGINT, DATE, TEXT, struct_of
from duewatch.sources.small_frames import create_literal_df
from duewatch.sources.store import BatchTable
from duewatch.sources.workspace import input_paths

BATCH_PREFIX = "batch_"

# Manifest entry: a file version and the exclusive cutoff date up to which its rows were ingested.
_ENTRY = struct_of(path=TEXT, size=BIGINT, modified=BIGINT, taken_until=DATE)
_NO_DATE_LIMIT = date.max


class Batch(NamedTuple):
    """Rows to ingest. `starts_over` marks a full refresh, which holds all source rows and replaces earlier batches."""

    label: str
    rows: DataFrame
    starts_over: bool


class FileManifest:
    """Tracks which source files the target has ingested as of each batch.

    Entries are written before their batch is applied and take effect only once the target commits the batch label, so
    a failure in between neither loses nor duplicates rows. Tracking is per file, since Spark lists the files anyway.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._entries = BatchTable(spark, path, _ENTRY)

    def next_batch(
        self,
        deliveries_df: DataFrame,
        last_label: str | None,
        until: date | None = None,
    ) -> Batch | None:
        """Return the batch after `last_label`, or None if nothing is pending. Fully ingested files are not opened.

        If a previously ingested file was modified or deleted, new rows cannot be identified, so the
        batch is a full refresh.

        Args:
            until: exclusive cutoff; rows loaded on or after this date are deferred to a later batch.
        """
        ingested = (
            {
                entry[:-1]: entry.taken_until
                for entry in self._entries.read(last_label).collect()
            }
            if last_label
            else {}
        )
        current_files = self._versions(deliveries_df)
        cutoff = until or _NO_DATE_LIMIT
        is_full_refresh = not ingested.keys() <= set(current_files)
        if is_full_refresh:
            ingested = {}
        pending_paths = defaultdict(list)
        for file in current_files:
            if ingested.get(file, date.min) < cutoff:
                pending_paths[ingested.get(file)].append(file[0])
        if last_label and not pending_paths and not is_full_refresh:
            return None

        label = f"{BATCH_PREFIX}{int(last_label.removeprefix(BATCH_PREFIX)) + 1 if last_label else 1}"
        entries = [
            (*file, max(ingested.get(file, cutoff), cutoff)) for file in current_files
        ]
        self._entries.write(
            create_literal_df(self._spark, entries, _ENTRY).coalesce(1), label
        )
        predicates = (
            _build_batch_filter(paths, since, cutoff)
            for since, paths in pending_paths.items()
        )
        return Batch(
            label,
            deliveries_df.filter(reduce(Column.__or__, predicates, F.lit(False))),
            is_full_refresh,
        )

    def _versions(self, df: DataFrame) -> list[tuple[str, int, int]]:
        paths = input_paths(df)
        if not paths:
            return []
        files_df = (
            self._spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load(paths)
        )
        versions_df = files_df.select(
            "_metadata.file_path", "length", F.unix_micros("modificationTime")
        )
        return [tuple(file) for file in versions_df.collect()]


def _build_batch_filter(paths: list[str], since: date | None, cutoff: date) -> Column:
    predicate = F.col("_metadata.file_path").isin(paths)
    loaded_at = F.col("loaded_at")
    if since:
        predicate &= loaded_at >= start_of_day(since)
    return (
        predicate
        if cutoff == _NO_DATE_LIMIT
        else predicate & (loaded_at < start_of_day(cutoff))
    )
