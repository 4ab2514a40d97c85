"""Read and write token sequences as length-delimited binary records, with a separate index for random access.

A record file is a sequence of frames. All numbers are little-endian:

    uint64 length | uint32 checksum of the length | payload of that length | uint32 checksum of the payload

Checksums are masked CRC-32 values, so they remain effective on data with embedded checksums. The payload
contains a flag indicating whether the document has an id, the id as int64, one byte giving the token id width
in bytes (2 if all ids fit, otherwise 4), and the token ids.

The `index` Parquet table in the same directory has one row per record: `doc_id`, `file`, `offset`, `size` (of
the frame), `n_tokens` and `start`, the total number of tokens in all preceding records.
"""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate, groupby
from operator import itemgetter
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import from_arrow_schema

from duewatch.llm.blocks import split_into_blocks, map_batches, get_text_bytes
from duewatch.llm.chunk_table import (
    CHUNK_BLOCK_BYTES,
    to_token_id_array,
    get_token_id_type,
)
from duewatch.llm.frames import stored, text_or_empty
from duewatch.scale.skew import get_shuffle_partitions
from duewatch.sources.small_frames import create_literal_df
from duewatch.sources.workspace import matching_paths

_LENGTH_BYTES = 8
_CHECKSUM_BYTES = 4
_PAYLOAD_HEAD = "<?qB"

# Standard masking constant that common record formats add to the rotated CRC.
_MASK_DELTA = 0xA282EAD8

_READ_BYTES = 4 << 20

_ENTRY = pa.schema(
    {
        "file": pa.string(),
        **dict.fromkeys(
            ("offset", "size", "doc_id", "n_tokens", "start", "part"), pa.int64()
        ),
    }
)


class CorruptRecord(ValueError):
    """Raised when a frame is truncated or fails checksum validation."""


def encode_record(doc_id: int | None, token_ids: np.ndarray) -> bytes:
    """Serialize a document's id and token ids into a record frame."""
    width = 2 if token_ids.max(initial=0) < 1 << 16 else 4
    payload = (
        struct.pack(_PAYLOAD_HEAD, doc_id is not None, doc_id or 0, width)
        + token_ids.astype(f"<u{width}").tobytes()
    )
    length = len(payload).to_bytes(_LENGTH_BYTES, "little")
    return b"".join((length, _masked_crc(length), payload, _masked_crc(payload)))


def decode_record(frame: bytes) -> tuple[int | None, np.ndarray]:
    """Validate a frame's length and both checksums, then return its document id and token ids."""
    payload_start = _LENGTH_BYTES + _CHECKSUM_BYTES
    length = frame[:_LENGTH_BYTES]
    payload = frame[payload_start:-_CHECKSUM_BYTES]
    if frame[_LENGTH_BYTES:payload_start] != _masked_crc(length) or int.from_bytes(
        length, "little"
    ) != len(payload):
        raise CorruptRecord("the length is wrong")
    if frame[-_CHECKSUM_BYTES:] != _masked_crc(payload):
        raise CorruptRecord("the payload fails its checksum")
    has_id, doc_id, width = struct.unpack_from(_PAYLOAD_HEAD, payload)
    return doc_id if has_id else None, np.frombuffer(
        payload, f"<u{width}", offset=struct.calcsize(_PAYLOAD_HEAD)
    )


def write_records(
    docs: DataFrame,
    output_dir: str,
    encode: Callable[[list[bytes]], list[np.ndarray]],
    file_bytes: int = 1 << 30,
) -> None:
    """Tokenize each text in full and write one record per row, in ascending `doc_id` order.

    Null ids sort first, and ties are broken by a hash of the text. Duplicate rows each get a record. Null text is
    encoded as an empty string, other columns are ignored, and empty input produces an empty index.

    Each task attempt writes its own files. The index is written last and references only files from the attempts
    that Spark accepted, so a lost executor can leave an orphaned file but never an incorrect record.

    Args:
        output_dir: Directory with no existing index, accessible to both Spark and PyArrow from all executors.
        encode: Function that returns the token ids for each text in a block; see `TextEncoder`.
        file_bytes: File size at which a task rolls over to a new file.
    """
    spark = docs.sparkSession
    if matching_paths(spark, f"{output_dir}/index"):
        raise FileExistsError(f"{output_dir} holds records already")
    uri = _resolve_uri(spark, output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(uri)
        encoded = (
            record
            for block in split_into_blocks(batches, CHUNK_BLOCK_BYTES)
            for record in zip(
                block["doc_id"].to_pylist(), encode(get_text_bytes(block)), strict=True
            )
        )
        indexed = _index_records(encoded, TaskContext.get().partitionId(), file_bytes)
        for file_name, records in groupby(indexed, itemgetter("file")):
            fs.create_dir(path)
            entries = []
            with fs.open_output_stream(
                f"{path}/{file_name}", buffer_size=_READ_BYTES
            ) as file:
                for record in records:
                    file.write(record.pop("frame"))
                    entries.append(record)
                    if len(entries) == 10_000:
                        yield pa.RecordBatch.from_pylist(entries, _ENTRY)
                        entries = []
            yield pa.RecordBatch.from_pylist(entries, _ENTRY)

    sort_keys = ["doc_id", F.xxhash64("text")]
    n_partitions = get_shuffle_partitions(docs)
    input_df = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    # Salt with the source partition id so that even duplicates of one row can be spread across tasks.
    partitioned_df = input_df.withColumn(
        "origin", F.spark_partition_id()
    ).repartitionByRange(n_partitions, *sort_keys, "origin")
    sorted_df = partitioned_df.drop("origin").sortWithinPartitions(*sort_keys)
    index_df = stored(
        map_batches(sorted_df, write_partition, from_arrow_schema(_ENTRY))
    )
    _with_global_offsets(index_df).write.parquet(f"{output_dir}/index")


def read_records(
    spark: SparkSession,
    input_dir: str,
    shuffle_seed: int | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read all records as `doc_id`, `start`, `n_tokens` and `ids`.

    A corrupt record fails the job with an error that reports its file and byte offset.

    Args:
        shuffle_seed: If set, return records in seeded random order instead of write order. Only the index is
            shuffled; records are then fetched by offset.
        packed: Whether to return the ids as little-endian uint32 values in a binary column.
    """
    uri = _resolve_uri(spark, input_dir)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(uri)
        for batch in batches:
            _, chunk_starts = np.unique(
                batch["size"].to_numpy().cumsum() // _READ_BYTES, return_index=True
            )
            for start, end in zip(chunk_starts, [*chunk_starts[1:], len(batch)]):
                entries = batch[start:end]
                doc_ids, sequences = zip(*_fetch_records(fs, path, entries.to_pylist()))
                columns = [
                    pa.array(doc_ids, pa.int64()),
                    entries["start"],
                    [len(ids) for ids in sequences],
                ]
                yield pa.record_batch(
                    [*columns, to_token_id_array(sequences, packed)],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    sort_keys = (
        [] if shuffle_seed is None else [F.xxhash64("start", F.lit(shuffle_seed))]
    )
    sort_keys += ["file", "offset"]
    index_df = spark.read.parquet(f"{input_dir}/index").select(
        "file", "offset", "size", "start"
    )
    sorted_df = index_df.repartitionByRange(
        get_shuffle_partitions(index_df), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    return sorted_df.mapInArrow(
        read_partition,
        f"doc_id long, start long, n_tokens long, ids {get_token_id_type(packed)}",
    )


def _masked_crc(data: bytes) -> bytes:
    crc = zlib.crc32(data)
    return (((crc >> 15 | crc << 17) + _MASK_DELTA) & 0xFFFFFFFF).to_bytes(
        _CHECKSUM_BYTES, "little"
    )


def _index_records(
    records: Iterable[tuple[int | None, np.ndarray]], partition_id: int, file_bytes: int
) -> Iterator[dict]:
    """Yield each record's index entry and serialized `frame`. `start` is relative to the partition."""
    attempt_id = uuid4().hex
    file_index = 0
    offset = 0
    start = 0
    for doc_id, token_ids in records:
        if offset >= file_bytes:
            file_index, offset = file_index + 1, 0
        frame = encode_record(doc_id, token_ids)
        file_name = f"{partition_id:07d}-{file_index:05d}-{attempt_id}.records"
        yield dict(
            zip(
                _ENTRY.names,
                (
                    file_name,
                    offset,
                    len(frame),
                    doc_id,
                    len(token_ids),
                    start,
                    partition_id,
                ),
            ),
            frame=frame,
        )
        offset = offset + len(frame)
        start = start + len(token_ids)


def _with_global_offsets(index_df: DataFrame) -> DataFrame:
    """Add the token count of all preceding partitions to `start`. Collects only one total per write task."""
    totals = dict(sorted(index_df.groupBy("part").sum("n_tokens").collect()))
    partition_offsets = list(zip(totals, accumulate(totals.values(), initial=0)))
    offsets_df = create_literal_df(
        index_df.sparkSession,
        partition_offsets,
        StructType.fromDDL("part long, shift long"),
    )
    shifted_df = index_df.join(F.broadcast(offsets_df), "part").withColumn(
        "start", F.col("start") + F.col("shift")
    )
    return shifted_df.drop("part", "shift")


def _fetch_records(
    fs: FileSystem, path: str, entries: list[dict]
) -> list[tuple[int | None, np.ndarray]]:
    """Fetch the records for the given index entries, opening each file once and coalescing adjacent reads."""
    get_location = itemgetter("file", "offset")
    records = {}
    for file_name, file_entries in groupby(
        sorted(entries, key=get_location), itemgetter("file")
    ):
        offsets, sizes = np.array(
            [(entry["offset"], entry["size"]) for entry in file_entries]
        ).T
        split_points = np.flatnonzero(offsets[1:] != (offsets + sizes)[:-1]) + 1
        with fs.open_input_file(f"{path}/{file_name}") as file:
            for run_offsets, run_sizes in zip(
                np.split(offsets, split_points), np.split(sizes, split_points)
            ):
                reader = pa.BufferReader(
                    file.read_at(int(run_sizes.sum()), int(run_offsets[0]))
                )
                for offset, size in zip(run_offsets.tolist(), run_sizes.tolist()):
                    try:
                        records[file_name, offset] = decode_record(reader.read(size))
                    except CorruptRecord as exc:
                        raise CorruptRecord(
                            f"{file_name} at byte {offset}: {exc}"
                        ) from None
    return [records[get_location(entry)] for entry in entries]


def _resolve_uri(spark: SparkSession, directory: str) -> str:
    """Resolve a Spark directory path to a fully qualified URI that PyArrow can open."""
    path = spark._jvm.org.apache.hadoop.fs.Path(directory)
    qualified = path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path)
    return re.sub(r"^s3[an]:", "s3:", qualified.toUri().toASCIIString())
