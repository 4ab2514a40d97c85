"""Readers for CSV files with a header row: the partner sheet and plain copies of the other tables."""

from __future__ import annotations

import csv
from collections import defaultdict
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from duewatch.sources.schemas import (
    REGISTRY_SCHEMA,
    TEXT,
    resolve_column_names,
    struct_of,
)
from duewatch.sources.small_frames import create_empty_df
from duewatch.sources.store import FileFormat
from duewatch.sources.workspace import input_paths, matching_paths

# Lossless RFC 4180: quotes are escaped by doubling, whitespace is preserved, and fields may span lines.
# Multiline CSV files are not splittable, so the writer limits the number of records per file.
CSV = FileFormat(
    "csv",
    {
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "mode": "FAILFAST",
        "maxRecordsPerFile": "1000000",
    },
)

# Strings that represent a missing value in the partner sheet.
MISSING_MARKERS = ("", "nan", "NaN", "N/A", "n/a", "NA", "NULL", "null", "None")

_POSITION = "registry_pos"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    headings: Mapping[str, str] | None = None,
    separator: str = ",",
    line_breaks: bool = True,
) -> DataFrame:
    """Read well-formed CSV files using each file's own header. Columns may be in any order; extra ones are ignored.

    A malformed line fails the job; use `export_lines` for exports that may contain malformed lines.

    Args:
        headings: maps header names to schema column names where they differ.
        line_breaks: whether a quoted field may span lines. Files are only splittable when this is false.

    Raises:
        ValueError: if a schema column is missing or duplicated in a file's header. Raised before any rows are read.
    """
    options = {
        **CSV.options,
        "sep": separator,
        "multiLine": line_breaks,
        "recursiveFileLookup": True,
    }
    dfs = []
    for header, files in _group_files_by_header(spark, path, separator).items():
        column_names = resolve_column_names(header, schema.names, headings, files[0])
        unused_fields = {
            i: StructField(f"_unused_{i}", TEXT)
            for i, name in enumerate(column_names)
            if name not in schema.names
        }
        file_schema = StructType(
            [
                unused_fields.get(i) or schema[name]
                for i, name in enumerate(column_names)
            ]
        )
        dfs.append(
            spark.read.options(**options)
            .schema(file_schema)
            .csv(files)
            .select(*schema.names)
        )
    return reduce(DataFrame.union, dfs) if dfs else create_empty_df(spark, schema)


def read_registry_sheet(
    spark: SparkSession,
    path: str,
    separator: str = ",",
    headings: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the partner sheet with `read_csv`, keeping every cell as a string.

    Missing-value markers are converted to null in every column except `partner_id`. The `registry_pos` column
    is optional for a single-file sheet: if it is absent, rows are numbered in file order.
    """
    headers = [
        header
        for header, files in _group_files_by_header(spark, path, separator).items()
        for _ in files
    ]
    if not headers:
        raise ValueError(f"the partner sheet at {path} has no header")
    needs_row_numbers = len(headers) == 1 and _POSITION not in resolve_column_names(
        headers[0], (), headings, path
    )
    schema = struct_of(
        [
            field
            for field in REGISTRY_SCHEMA
            if field.name != _POSITION or not needs_row_numbers
        ]
    )
    column_exprs = {
        name: F.when(~F.col(name).isin(*MISSING_MARKERS), F.col(name))
        for name in REGISTRY_SCHEMA.names
    }
    column_exprs["partner_id"] = F.coalesce("partner_id", F.lit(""))
    column_exprs[_POSITION] = (
        F.monotonically_increasing_id() + 1 if needs_row_numbers else F.col(_POSITION)
    )
    sheet_df = read_csv(spark, path, schema, headings, separator)
    return sheet_df.select(*(expr.alias(name) for name, expr in column_exprs.items()))


def _group_files_by_header(
    spark: SparkSession, path: str, separator: str
) -> dict[tuple[str, ...], list[str]]:
    """Group the non-empty files at `path` by header. Only the start of each file is read."""
    files = input_paths(spark.read.text(path))
    files_by_header = defaultdict(list)
    with ThreadPoolExecutor() as pool:
        for file, header in zip(
            files, pool.map(partial(_read_header, spark, separator), files)
        ):
            if header:
                files_by_header[header].append(file)
    return files_by_header


def _read_header(spark: SparkSession, separator: str, file: str) -> tuple[str, ...]:
    java_io = spark._jvm.java.io
    hadoop = spark._jvm.org.apache.hadoop
    hadoop_conf = spark._jsc.hadoopConfiguration()
    path = hadoop.fs.Path(*matching_paths(spark, file))
    stream = path.getFileSystem(hadoop_conf).open(path)
    codec = hadoop.io.compress.CompressionCodecFactory(hadoop_conf).getCodec(path)
    stream_reader = java_io.InputStreamReader(
        codec.createInputStream(stream) if codec else stream, "UTF-8"
    )
    with closing(java_io.BufferedReader(stream_reader)) as reader:
        lines = (
            line.removeprefix("\N{BYTE ORDER MARK}") + "\n"
            for line in iter(reader.readLine, None)
        )
        return tuple(next(filter(None, csv.reader(lines, delimiter=separator)), ()))
