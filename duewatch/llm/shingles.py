"""Word n-gram (shingle) sets, sorted in a corpus-wide order that puts frequent n-grams last."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from duewatch.llm.blocks import split_into_blocks, map_batches, get_text_bytes
from duewatch.llm.frames import text_or_empty
from duewatch.llm.hashing import Words, mix64

_LEVEL_BITS = 4
_COUNTERS_PER_ROW = 1 << 11


def hash_shingles(texts: Sequence[bytes], n: int) -> Iterator[np.ndarray]:
    """Yield the 64-bit hashes of each text's word n-grams.

    A text with fewer than `n` words produces a single shingle, or none if it has no words.
    """
    words = Words(texts)
    word_hashes = shingle_hashes = words.hashes()
    for shift in range(1, n):
        shingle_hashes = mix64(shingle_hashes[:-1]) + word_hashes[shift:]
    for start, end in pairwise(words.offsets.tolist()):
        if end - start >= n:
            yield shingle_hashes[start : end - n + 1]
        else:
            yield np.array(
                [xxh3_64_intdigest(word_hashes[start:end])] if end > start else [],
                np.uint64,
            )


def build_ordered_shingle_sets(
    texts: Sequence[bytes], n: int, levels: np.ndarray
) -> list[np.ndarray]:
    """Return each text's distinct n-grams, sorted by frequency level and then by the top 60 bits of the hash."""
    shingle_sets = []
    for hashes in hash_shingles(texts, n):
        shingle_levels = levels[_counter_index(hashes, len(levels))].astype(np.uint64)
        shingles = np.sort(shingle_levels << (64 - _LEVEL_BITS) | hashes >> _LEVEL_BITS)
        shingle_sets.append(
            np.concatenate((shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]))
        )
    return shingle_sets


def compute_frequency_levels(docs: DataFrame, n: int, counter_bits: int) -> np.ndarray:
    """Count the corpus's n-grams in 2 ** `counter_bits` hashed counters and quantize each count to a one-byte level.

    Level 0 is the noise floor from collisions between rare n-grams. Each higher level represents twice the count.
    """
    n_counters = 1 << counter_bits
    row_size = min(n_counters, _COUNTERS_PER_ROW)

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(n_counters, np.uint32)
        for block in split_into_blocks(batches):
            hashes = np.concatenate(list(hash_shingles(get_text_bytes(block), n)))
            np.add.at(counters, _counter_index(hashes, n_counters), np.uint32(1))
        if counters.any():
            rows = [row.tobytes() for row in counters.reshape(-1, row_size)]
            yield pa.record_batch(
                {"first": range(0, n_counters, row_size), "counts": rows}
            )

    def quantize_counts(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(row_size, np.int64)
        for batch in batches:
            for counts in batch["counts"]:
                totals += np.frombuffer(counts.as_buffer(), np.uint32)
        row_levels = np.log2(np.maximum(totals / (np.median(totals) + 2), 1)).clip(
            max=(1 << _LEVEL_BITS) - 1
        )
        yield pa.record_batch(
            {
                "first": [key[0].as_py()],
                "levels": [row_levels.astype(np.uint8).tobytes()],
            }
        )

    counts_df = map_batches(
        docs.select(text_or_empty().alias("text")),
        count_shingles,
        "first long, counts binary",
    )
    levels = np.zeros(n_counters, np.uint8)
    for start, row_levels in (
        counts_df.groupBy("first")
        .applyInArrow(quantize_counts, "first long, levels binary")
        .collect()
    ):
        levels[start : start + row_size] = np.frombuffer(row_levels, np.uint8)
    return levels


def _counter_index(hashes: np.ndarray, n_counters: int) -> np.ndarray:
    return hashes.view(np.int64) & (n_counters - 1)
