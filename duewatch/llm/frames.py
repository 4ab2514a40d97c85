"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duewatch.scale.joins import salted_join
from duewatch.scale.skew import find_heavy_keys, is_heavy
from duewatch.sources.workspace import Arguments, materialize, materialized

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Composite key that distinguishes texts with null or duplicate ids and spreads duplicate texts across partitions.
TEXT_KEY = ["doc_key", "text_key"]

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def text_key() -> list[Column]:
    """Build the `TEXT_KEY` columns for a DataFrame of documents."""
    doc_key = F.coalesce(F.col("doc_id").cast("long"), F.lit(0))
    return [doc_key.alias("doc_key"), F.xxhash64(text_or_empty()).alias("text_key")]


def pack_row() -> Column:
    """Pack all columns into a `row` struct to avoid name collisions with an operator's intermediate columns."""
    return F.struct("*").alias("row")


def unpack_row(rows: DataFrame, **result_cols: Column) -> DataFrame:
    """Expand the `row` struct into columns and add `result_cols`, overwriting any columns with the same name."""
    field_names = rows.schema["row"].dataType.names
    columns = {name.lower(): F.col("row")[name].alias(name) for name in field_names}
    columns.update({name: column.alias(name) for name, column in result_cols.items()})
    return rows.select(*columns.values())


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if `func` references it for every array element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def stored(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame as a table in the shared directory, so it survives executor loss.

    The upstream shuffle files are no longer needed once the table is written, so they are cleaned up immediately.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialize(rows, compression="zstd")
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def stores_only_result(
    build: Callable[Arguments, DataFrame],
) -> Callable[Arguments, DataFrame]:
    """Decorate a function to materialize its result with `stored` and clean up its intermediate tables."""
    return materialized(build, stored)


def skew_join(
    rows: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Join two tables that both scale with the corpus, salting values of the first join key that are hot in `rows`."""
    return salted_join(
        rows, lookup_df, join_keys, how, find_heavy_keys(join_keys[0], rows)
    )


def join_by_text(
    docs: DataFrame, lookup_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join documents to a lookup table that is unique on `TEXT_KEY`, salting heavily duplicated rows.

    Duplicate rows share an id, so texts are sampled only if there is a hot id. Salting is never done on the id
    alone, as that would replicate the many distinct texts with a null id to every task.
    """
    hot_ids = find_heavy_keys("doc_key", docs)
    if not hot_ids:
        return docs.join(lookup_df, TEXT_KEY, how)
    docs, lookup_df = (
        df.withColumn("row_key", F.xxhash64(*TEXT_KEY)) for df in (docs, lookup_df)
    )
    hot_row_keys = find_heavy_keys("row_key", docs.filter(is_heavy("doc_key", hot_ids)))
    return salted_join(docs, lookup_df, ["row_key", *TEXT_KEY], how, hot_row_keys).drop(
        "row_key"
    )
