"""Manage storage for job outputs and intermediate results."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import ParamSpec
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

Arguments = ParamSpec("Arguments")

# Paths of the tables written by `materialize` during the innermost active `materialized` call.
_intermediate_tables: ContextVar[list[str]] = ContextVar("intermediate_tables")


def get_shared_dir(spark: SparkSession) -> str:
    """Return a directory that is shared by all executors and survives executor loss.

    On a cluster, configure it with `spark.checkpoint.dir`. It may be unset only in local mode,
    which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="duewatch-"))
    return sc.getCheckpointDir()


def resolve_work_dir(spark: SparkSession, work_dir: str | None = None) -> str:
    """Return the directory for a job's tables: `work_dir`, or a new path under the shared directory.

    A job can read the outputs of previous runs only if it uses the same `work_dir`.
    """
    if not work_dir:
        return f"{get_shared_dir(spark)}/duewatch/{uuid4().hex}"
    if re.search(r"[*?\[\]{}]", str(work_dir)):
        raise ValueError(
            f"Spark would read the work folder {work_dir} as a pattern and miss what is stored there"
        )
    return str(work_dir).rstrip("/")


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write a DataFrame to Parquet in the shared directory and read it back to truncate its lineage."""
    spark = rows.sparkSession
    path = resolve_work_dir(spark)
    rows.write.parquet(path, mode="errorifexists", compression=compression)
    _intermediate_tables.get([]).append(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialized(
    build: Callable[Arguments, DataFrame],
    store: Callable[[DataFrame], DataFrame] = materialize,
) -> Callable[Arguments, DataFrame]:
    """Decorate a function to materialize its result and then delete its intermediate tables.

    Only directories created by the same call are deleted, so inputs are preserved. Nothing is deleted on failure.
    """

    @wraps(build)
    def build_and_store(*args: Arguments.args, **kwargs: Arguments.kwargs) -> DataFrame:
        intermediate_paths = []
        token = _intermediate_tables.set(intermediate_paths)
        try:
            df = build(*args, **kwargs)
        finally:
            _intermediate_tables.reset(token)
        result_df = store(df)
        for path in intermediate_paths:
            fs, hadoop_path = _resolve_hadoop_path(result_df.sparkSession, path)
            fs.delete(hadoop_path, True)
        return result_df

    return build_and_store


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse across writes and unpersist it on exit. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def input_paths(rows: DataFrame) -> list[str]:
    """Return a DataFrame's input file paths, with glob characters escaped so Spark reads them literally."""
    return sorted(
        re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", unquote(uri)) for uri in rows.inputFiles()
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file unless it exists, on any file system that the session can write to."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths that match a glob pattern, on any file system that the session can read."""
    fs, glob_path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(glob_path) or ()]


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Resolve a path to a Hadoop (FileSystem, Path) pair using the session's configuration."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
