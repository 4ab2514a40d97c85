"""Helpers for small DataFrames and lists whose size depends on the date range rather than the data volume."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from duewatch.functions.clock import to_date
from duewatch.functions.columns import ColumnLike


def create_calendar_df(
    spark: SparkSession, start_date: date, end_date: date, col_name: str
) -> DataFrame:
    """Create a DataFrame with one row per day from `start_date` to `end_date`, inclusive."""
    offsets_df = spark.range(0, (end_date - start_date).days + 1, numPartitions=1)
    return offsets_df.select(
        F.date_add(F.lit(start_date), F.col("id").cast("int")).alias(col_name)
    )


def collect_distinct_dates(df: DataFrame, time_col: ColumnLike) -> list[date]:
    """Collect the sorted, distinct, non-null dates in a date or timestamp column (at most 366 per year)."""
    return sorted(
        day
        for (day,) in df.select(to_date(time_col).alias("day"))
        .dropna()
        .distinct()
        .collect()
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so reading it does not start a Python worker."""
    columns = {name: [row[i] for row in rows] for i, name in enumerate(schema.names)}
    return spark.createDataFrame(pa.table(columns), schema)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from the query plan."""
    null_columns = (
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    )
    return spark.range(0).select(*null_columns).limit(0)
