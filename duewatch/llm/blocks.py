"""Helpers for passing text to Python tasks in size-limited Arrow blocks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_type

from duewatch.llm.frames import pack_row, unpack_row
from duewatch.llm.hashing import sizes_to_offsets

BLOCK_BYTES = 1 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20

# Takes a list of UTF-8 encoded texts and returns the output columns, each with one value per text.
TextFunction = Callable[[list[bytes]], Sequence]


def map_batches(df: DataFrame, func: Callable, schema: StructType | str) -> DataFrame:
    """Apply `mapInArrow` to text rows, setting the session's Arrow batch limit to 4 MB unless already configured.

    Each task holds several off-heap copies of a batch, and Spark's default allows 64 MB for each.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        # The worker is reused across tasks, and Arrow's allocator would otherwise retain this task's memory.
        pa.default_memory_pool().release_unused()

    conf = df.sparkSession.conf
    conf.set(_BATCH_BYTES_SETTING, conf.get(_BATCH_BYTES_SETTING, str(_BATCH_BYTES)))
    return df.mapInArrow(process_partition, schema)


def split_into_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches into blocks of up to `block_bytes` of `text`. A block may exceed the limit by at most one row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
        _, starts, counts = np.unique(
            (sizes.cumsum() - sizes) // block_bytes,
            return_index=True,
            return_counts=True,
        )
        for start, count in zip(starts, counts):
            yield batch.slice(start, count)


def get_text_bytes(block: pa.RecordBatch | pa.Table) -> list[bytes]:
    """Return the block's texts as UTF-8 bytes, treating null as empty."""
    return [text or b"" for text in block["text"].cast(pa.large_binary()).to_pylist()]


def to_list_array(arrays: Sequence[np.ndarray]) -> pa.ListArray:
    """Build an Arrow list array with one row per input array."""
    return pa.ListArray.from_arrays(
        sizes_to_offsets([len(array) for array in arrays]), np.concatenate(arrays)
    )


def map_texts(
    docs: DataFrame,
    func_factory: Callable[[], TextFunction],
    result_ddl: str,
    keep_text: bool = True,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add columns computed in Python from each text, without a shuffle. Null text is passed as empty bytes.

    Args:
        func_factory: called once per task; returns the function to apply to each of the task's blocks.
        result_ddl: schema of the new columns, as a DDL string.
        keep_text: whether to keep the `text` column in the output.
    """
    result_schema = StructType.fromDDL(result_ddl)
    arrow_types = [to_arrow_type(field.dataType) for field in result_schema]
    packed_row = (
        pack_row().withField("text", F.lit(""))
        if keep_text
        else pack_row().dropFields("text")
    )
    input_df = docs.select(
        packed_row.alias("row"), F.col("text").cast("string").alias("text")
    )
    passthrough_cols = ["row", "text"] if keep_text else ["row"]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        func = func_factory()
        for block in split_into_blocks(batches, block_bytes):
            columns = [
                pa.array(values, dtype)
                for values, dtype in zip(
                    func(get_text_bytes(block)), arrow_types, strict=True
                )
            ]
            yield pa.record_batch(
                [*block.select(passthrough_cols).columns, *columns],
                names=[*passthrough_cols, *result_schema.names],
            )

    mapped_df = map_batches(
        input_df,
        process_partition,
        StructType([*input_df.select(passthrough_cols).schema, *result_schema]),
    )
    return unpack_row(
        mapped_df, **{name: mapped_df[name] for name in mapped_df.columns[1:]}
    )
