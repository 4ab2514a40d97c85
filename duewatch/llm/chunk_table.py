"""Doing a tokenizer's work once for each distinct chunk of text, and joining the results back by position."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType
from pyspark.sql.pandas.types import from_arrow_type

from duewatch.llm.blocks import (
    split_into_blocks,
    to_list_array,
    map_batches,
    get_text_bytes,
)
from duewatch.llm.frames import stored, text_or_empty
from duewatch.scale.skew import get_shuffle_partitions

# Large blocks repeat more of their chunks.
CHUNK_BLOCK_BYTES = 4 << 20

# Bytes of chunks in the table that all executors get, and bytes that a worker's own table may grow to.
SHARED_TABLE_BYTES = 8 << 20
_WORKER_TABLE_BYTES = 48 << 20

_CHUNKS_PER_CALL = 4096


class Segmenter(Protocol):
    """A tokenizer that treats each chunk of a text on its own."""

    result_type: pa.DataType

    def split(self, texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
        """All chunks of the texts in order, and the offsets at which each text's chunks begin and the last end."""

    def segment(self, chunks: list[str]) -> list:
        """The result for each chunk."""


class ChunkTable:
    """Results by chunk. A chunk that the table lacks is segmented on the spot, and is added while there is room."""

    def __init__(self, segmenter: Segmenter, known: pa.Table | None = None) -> None:
        self.segmenter = segmenter
        self._known = (
            _segment_chunks(segmenter, pa.array([], pa.string()))
            if known is None
            else known
        )

    def look_up(self, texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
        """The result for each chunk position of the texts, and the offsets of the texts among the positions."""
        chunks, offsets = self.segmenter.split(texts)
        coded = chunks.dictionary_encode()
        # Probing the block's chunks with the table's saves hashing the much larger table for every block.
        codes = pc.index_in(self._known["chunk"], value_set=coded.dictionary)
        found = codes.drop_null().to_numpy()
        missing = np.delete(np.arange(len(coded.dictionary)), found)
        new = _segment_chunks(self.segmenter, coded.dictionary.take(missing)).cast(
            self._known.schema
        )
        results = pa.concat_arrays(
            [
                *self._known["result"].filter(codes.is_valid()).chunks,
                *new["result"].chunks,
            ]
        )
        if self._known.nbytes + new.nbytes <= _WORKER_TABLE_BYTES and len(new):
            self._known = pa.concat_tables([self._known, new])
        row_of_code = np.argsort(np.concatenate((found, missing)))
        return results.take(row_of_code[coded.indices.to_numpy()]), offsets


def build_chunk_table(
    docs: DataFrame, load: Callable[[], Segmenter], max_bytes: int
) -> Callable[[], ChunkTable]:
    """Count the chunks of the whole corpus, segment each repeated one once, and share the table with all tasks.

    The table takes the most frequent chunks, up to `max_bytes` of them. Any other is segmented where it occurs, so
    the bound affects speed only. Returns a function that opens the table in a task.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter = load()
        for block in split_into_blocks(batches, CHUNK_BLOCK_BYTES):
            chunks, _ = segmenter.split(get_text_bytes(block))
            yield pa.record_batch(
                chunks.value_counts().flatten(), names=["chunk", "uses"]
            )

    def segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter = load()
        for batch in batches:
            yield from _segment_chunks(segmenter, batch["chunk"]).to_batches()

    schema = (
        StructType()
        .add("chunk", StringType())
        .add("result", from_arrow_type(load().result_type))
    )
    counted = map_batches(
        docs.select(text_or_empty().alias("text")), count, "chunk string, uses long"
    )
    repeated = (
        counted.groupBy("chunk").agg(F.sum("uses").alias("uses")).where("uses > 1")
    )
    graded = stored(
        repeated.select("chunk", F.floor(8 * F.log2("uses")).alias("grade"))
    )
    grades, room = [], max_bytes
    for grade, size in sorted(
        graded.groupBy("grade").agg(F.sum(F.octet_length("chunk"))).collect(),
        reverse=True,
    ):
        if size <= room:
            grades, room = [*grades, grade], room - size
    chosen = (
        graded.where(F.col("grade").isin(grades))
        .select("chunk")
        .repartition(get_shuffle_partitions(docs))
    )
    shared = docs.sparkSession.sparkContext.broadcast(
        chosen.mapInArrow(segment, schema).toArrow()
    )
    return lambda: ChunkTable(load(), shared.value)


def concat_token_ids(
    id_lists: pa.ListArray, offsets: np.ndarray, before: list[int], after: list[int]
) -> list[np.ndarray]:
    """Each text's ids: those of its chunks in order, between the given ones."""
    ids = id_lists.flatten().to_numpy()
    head = np.array(before, ids.dtype)
    tail = np.array(after, ids.dtype)
    return [
        np.concatenate((head, own, tail))
        for own in np.split(ids, id_lists.offsets.to_numpy()[offsets[1:-1]])
    ]


def get_token_id_type(packed: bool) -> str:
    """The type of a column of token ids: an array, or their bytes as little-endian unsigned 32-bit numbers."""
    return "binary" if packed else "array<int>"


def to_token_id_array(sequences: list[np.ndarray], packed: bool) -> pa.Array:
    """Id sequences as a column of `id_type(packed)`."""
    if packed:
        return pa.array([ids.astype("<u4").tobytes() for ids in sequences], pa.binary())
    return to_list_array(sequences).cast(pa.list_(pa.int32()))


def _segment_chunks(segmenter: Segmenter, chunks: pa.Array) -> pa.Table:
    calls = (
        chunks.slice(first, _CHUNKS_PER_CALL).to_pylist()
        for first in range(0, len(chunks), _CHUNKS_PER_CALL)
    )
    results = [
        pa.array(segmenter.segment(some), segmenter.result_type) for some in calls
    ]
    return pa.table(
        {
            "chunk": chunks,
            "result": pa.chunked_array(results, segmenter.result_type).combine_chunks(),
        }
    )
