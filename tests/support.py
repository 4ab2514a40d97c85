"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import io
import os
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime, time
from pathlib import Path
from threading import Lock
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from duewatch.jobs import Job, get_equivalent_sql
from duewatch.sources.schemas import NOTICE_META_SCHEMA, TABLE_SCHEMAS
from duewatch.sources.workspace import matching_paths, get_shared_dir

_STDOUT_LOCK = Lock()


def sample_dir(scale: str) -> str:
    """Return the sample data directory for the given scale factor."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def add_rows(data_dir: Path, table_name: str, rows: Sequence[Mapping]) -> None:
    """Append rows to a table as one Parquet file. Omitted columns are null."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file and rename it so that a running stream never reads a partial file.
    temp_file = table_dir / "_draft"
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table_name])),
        temp_file,
    )
    temp_file.rename(table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet")


def write_tables(data_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Write all source tables and return their directory. Tables that are not provided are written empty."""
    assert set(tables) <= set(TABLE_SCHEMAS)
    for name in TABLE_SCHEMAS:
        add_rows(data_dir, name, tables.get(name, []))
    return str(data_dir)


def delivery(partner_id: str | None, file_date: date, **columns: object) -> dict:
    """Build a delivery row loaded at noon on its file date."""
    row = {
        "partner_id": partner_id,
        "file_date": file_date,
        "loaded_at": datetime.combine(file_date, time(12)),
    }
    return {**row, **columns}


def make_registry_rows(*partner_ids: str, **columns: object) -> list[dict]:
    """Build one registry row per partner ID, numbered in the given order."""
    return [
        {"registry_pos": position, "partner_id": id_, **columns}
        for position, id_ in enumerate(partner_ids, 1)
    ]


def july(day: int) -> date:
    """Return a date in July 2026. The 1st, 8th and 15th are Wednesdays."""
    return date(2026, 7, day)


def july_at(day: int, hour: int = 12, minute: int = 0, second: int = 0) -> datetime:
    """Return a timestamp in July 2026."""
    return datetime(2026, 7, day, hour, minute, second)


def make_notice(
    partner_id: str | None, notice_id: int, created_at: datetime, **columns: object
) -> dict:
    """Build a notice queue row for run 1. Nested `meta` fields can be passed like top-level columns."""
    meta = {
        name: columns.pop(name)
        for name in list(columns)
        if name in NOTICE_META_SCHEMA.names
    }
    row = {
        "notice_id": notice_id,
        "run_id": 1,
        "created_at": created_at,
        "meta": {"partner_id": partner_id, **meta},
    }
    return {**row, **columns}


def make_responses(*rows: tuple) -> list[dict]:
    """Build dispatch response rows with sequential IDs.

    Each tuple is (notice_id, responded_at, http_status, error_text, elapsed_ms); trailing fields may be omitted.
    """
    return [
        dict(zip(TABLE_SCHEMAS["dispatch_responses"].names, (i, *row)))
        for i, row in enumerate(rows)
    ]


def make_scheduled_run(run_id: int, **columns: object) -> dict:
    """Build a row for a run that started at 08:00 on July 1, 2026."""
    return {
        "run_id": run_id,
        "run_date": july(1),
        "started_at": july_at(1, 8),
        **columns,
    }


def read_committed_rows(table_dir: Path, file_format: str = "parquet") -> list[dict]:
    """Read all committed rows of a stored table, including superseded ones, bypassing the library's reader."""
    files = [
        str(file)
        for marker in table_dir.glob("commit=*/*/_SUCCESS")
        for file in marker.parent.rglob(f"*.{file_format}")
    ]
    return (
        duckdb.sql(f"FROM read_{file_format}({files})").to_arrow_table().to_pylist()
        if files
        else []
    )


@contextmanager
def stop_while_writing(table_name: str, finish_first: bool = False) -> Iterator[None]:
    """Inject a failure into the enclosed job after it writes the given table's files.

    The job fails just before the commit, or just after it if `finish_first` is set.
    """
    original_save = DataFrameWriter.save

    def save_with_failure(writer: DataFrameWriter, path: str) -> None:
        if f"/{table_name}/commit=" not in path:
            return original_save(writer, path)
        original_save(
            writer.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", finish_first
            ),
            path,
        )
        raise RuntimeError("stopped by the test")

    with patch.object(DataFrameWriter, "save", save_with_failure), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the DataFrame's physical plan as a string."""
    with _STDOUT_LOCK, redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the physical plan of each DataFrame written within the context."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer: DataFrameWriter, df: DataFrame) -> None:
        plans.append(get_physical_plan(df))
        original_init(writer, df)

    with patch.object(DataFrameWriter, "__init__", capture_plan):
        yield plans


@contextmanager
def new_intermediate_tables(spark: SparkSession) -> Iterator[set[str]]:
    """Yield a set that is populated on exit with the paths of new tables left in the shared directory."""
    pattern = f"{get_shared_dir(spark)}/duewatch/*"
    existing_paths = matching_paths(spark, pattern)
    new_paths = set()
    yield new_paths
    new_paths.update(set(matching_paths(spark, pattern)).difference(existing_paths))


def largest_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition, as a measure of skew."""
    sizes = [
        size
        for _, size in df.select(F.spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection and register a view for each table."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def comparable(value: object) -> object:
    """Normalize a Spark or DuckDB value to a common hashable form, rounding floats to 11 significant digits."""
    if isinstance(value, Mapping):
        return comparable(list(value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(comparable, value))
    return float(f"{value:.11g}") if isinstance(value, float) else value


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    """Convert rows to a multiset, ignoring order but preserving duplicate counts."""
    return Counter(
        map(comparable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that both inputs contain the same rows in any order, reporting a few differences on failure."""
    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus {extra[:3]}, {len(missing)} missing {missing[:3]}"


def assert_matches_sql(result_df: DataFrame, job: Job, data_dir: str) -> None:
    """Assert that a job's result has the same columns and rows as its equivalent SQL run on the same tables."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(get_equivalent_sql(job))
        assert result_df.columns == expected.columns
        assert_same_rows(result_df, expected.fetchall())
