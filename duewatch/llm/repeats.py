"""Suffix-array deduplication: remove every long substring that occurs more than once in the corpus.

A suffix array over the whole corpus would not fit on one machine, so windows (substrings of the minimum match
length) are first partitioned into buckets that keep identical windows together:

1. A window's anchor is its minimizer, the substring with the smallest hash, so identical windows have identical
   anchors. Adjacent windows usually share an anchor and form one segment, which is bucketed by the anchor's
   bytes. Only positions and hashes are shuffled at this stage.
2. A segment that is alone in its bucket contains no duplicates. Identical segments are duplicates in full, and
   only one representative is kept, so they add no cost to later stages.
3. The remaining segments are joined to their bytes. Oversized buckets are split using progressively longer
   substrings of their windows as the key.
4. Each task sorts the suffixes of a group of buckets by bucket-pointer refinement and extracts the duplicates.

A passage that meets the word threshold but is shorter than a window is bucketed by its own digest, so step 2
resolves it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import chain
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from duewatch.llm.blocks import map_texts
from duewatch.llm.frames import (
    TEXT_KEY,
    bind,
    join_by_text,
    pack_row,
    skew_join,
    stored,
    stores_only_result,
    text_key,
    unpack_row,
    text_or_empty,
)
from duewatch.llm.hashing import WHITESPACE, sizes_to_offsets
from duewatch.llm.suffix_array import GRAM_BYTES, find_duplicate_windows
from duewatch.scale.joins import lookup_join
from duewatch.scale.skew import get_shuffle_partitions

_SEGMENT_FIELDS = ("start", "end", "anchor", "bucket", "digest", "settled")
_RANGE_COLUMNS = [*TEXT_KEY, "start", "end"]

_WINDOWS_PER_PASS = 1 << 16
_SEGMENTS_PER_SORT = 1024
_SPLIT_FANOUT = 8

# Prose averages more bytes per word than this, including spaces, so few passages are shorter than the derived window.
_MIN_WORD_BYTES = 5

_WORD_BYTE_MASK = bytes(byte not in WHITESPACE for byte in range(256))
_TERM_BYTE_MASK = bytes(
    byte not in WHITESPACE + punctuation.encode() for byte in range(256)
)


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    max_bucket: int = 8192,
    min_words: int | None = None,
    passage_words: int | None = None,
) -> DataFrame:
    """Remove every byte covered by a duplicate substring of at least `min_bytes` UTF-8 bytes.

    All occurrences are removed, including overlapping ones and those within a single document. Matches are found
    in the original input and never cross document boundaries. Every row is returned with these columns added:

    - `n_bytes`, `n_removed`: the size of the text and the number of bytes removed;
    - `spans`: the maximal removed ranges, as byte offsets `start` and `end` (exclusive);
    - `kept_bytes`: the remaining bytes, which may contain partial characters at span boundaries;
    - `kept_text`: the remaining text with partial characters dropped.

    Null and empty texts count as zero bytes and pass through to `kept_text` unchanged. Identical rows count as
    duplicates of each other. Ids may be null or non-unique, and texts of any length are searched in full.

    Args:
        max_bucket: Maximum number of segments from one bucket that a task sorts. Does not affect the result.
        min_words: Also remove duplicate sequences of this many words, regardless of byte length. Words are split
            on ASCII whitespace, and a match may also start and end at punctuation within its first and last words.
        passage_words: Also add `passages`, spans covering every duplicate sequence of this many words, whether
            removed or not. Duplicates of that length, or of five bytes per word after the first, are merged where
            they overlap or touch and reported if the merged span has enough words. A partial word at a span
            boundary counts as a word. Does not affect what is removed.
    """
    if min_bytes < 2 * GRAM_BYTES or max_bucket < 1:
        raise ValueError(
            f"min_bytes must be at least {2 * GRAM_BYTES} and max_bucket at least 1"
        )
    if min_words is not None and min_words < 2:
        raise ValueError("min_words must be at least 2")
    if passage_words is not None and passage_words < 2:
        raise ValueError("passage_words must be at least 2")
    texts = docs.select(*text_key(), "text")
    if passage_words:
        spans_df = _find_spans_and_passages(
            texts, min_bytes, max_bucket, min_words, passage_words
        )
    else:
        spans_df = _find_duplicate_spans(texts, min_bytes, max_bucket, min_words)
    joined_df = join_by_text(docs.select(pack_row(), *text_key()), spans_df, "left")
    empty_spans = F.array().cast(spans_df.schema["spans"].dataType)
    data = text_or_empty().cast("binary")
    span_cols = {
        name: F.coalesce(name, empty_spans)
        for name in spans_df.columns
        if name not in TEXT_KEY
    }
    deduped_df = unpack_row(joined_df, **span_cols).withColumns(
        {
            "n_bytes": F.octet_length(text_or_empty()).cast("long"),
            "n_removed": count_covered_bytes("spans"),
            "kept_bytes": bind(data, _bytes_between_spans).cast("binary"),
            "kept_text": F.when(
                F.size("spans") > 0, bind(data, _text_between_spans)
            ).otherwise(F.col("text")),
        }
    )
    return (
        deduped_df.withColumn(
            "passages",
            _filter_spans_by_word_count(F.col("passages"), data, passage_words),
        )
        if passage_words
        else deduped_df
    )


def count_covered_bytes(spans_col: str) -> Column:
    """Return the total number of bytes covered by an array column of non-overlapping spans."""
    return F.aggregate(
        spans_col, F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )


@stores_only_result
def _find_spans_and_passages(
    texts: DataFrame,
    length: int,
    max_bucket: int,
    min_words: int | None,
    passage_words: int,
) -> DataFrame:
    """Find the `spans` to remove, plus candidate `passages` that have not yet been filtered by word count.

    The passage search uses lower thresholds and covers every occurrence of everything that will be removed, so
    only the texts it matches are searched again.
    """
    passage_length = min(
        length, max(_MIN_WORD_BYTES * (passage_words - 1), 2 * GRAM_BYTES)
    )
    passages_df = stored(
        _find_duplicate_spans(
            texts,
            passage_length,
            max_bucket,
            min(passage_words, min_words or passage_words),
        )
    )
    candidate_texts = stored(join_by_text(texts, passages_df.select(*TEXT_KEY), "semi"))
    spans_df = _find_duplicate_spans(candidate_texts, length, max_bucket, min_words)
    return passages_df.withColumnRenamed("spans", "passages").join(
        spans_df, TEXT_KEY, "left"
    )


def _find_duplicate_spans(
    texts: DataFrame, length: int, max_bucket: int, min_words: int | None
) -> DataFrame:
    """Return one row per text that contains duplicates, with its merged duplicate ranges as `spans`."""
    ranges = _find_duplicate_ranges(texts, length, max_bucket, min_words)
    ranges_by_text = ranges.groupBy(*TEXT_KEY).agg(
        F.collect_set(F.struct("start", "end")).alias("ranges")
    )
    return ranges_by_text.select(
        *TEXT_KEY, _merge_ranges(F.col("ranges")).alias("spans")
    )


@stores_only_result
def _find_duplicate_ranges(
    texts: DataFrame, length: int, max_bucket: int, min_words: int | None
) -> DataFrame:
    """Return possibly overlapping byte ranges whose union covers exactly the duplicate windows."""
    all_segments = stored(_build_segments(texts, length, min_words))
    segments = all_segments.filter("settled = 0").drop("settled")
    local_duplicates = all_segments.filter("settled = 1").select(*_RANGE_COLUMNS)
    bucket_stats = segments.groupBy("bucket").agg(
        F.count("*").alias("size"), (F.min("digest") != F.max("digest")).alias("mixed")
    )
    candidate_buckets = stored(bucket_stats.filter("size > 1").drop("size"))
    candidates = stored(skew_join(segments, candidate_buckets, ["bucket"], "inner"))
    duplicates, distinct = _deduplicate_segments(
        candidates.filter("mixed").drop("mixed")
    )
    range_dfs = [
        local_duplicates,
        candidates.filter("not mixed").select(*_RANGE_COLUMNS),
        duplicates,
    ]
    sortable_dfs = []

    distinct = stored(_with_segment_bytes(distinct, texts))
    band_width = length
    n_groups = max(
        distinct.count() // _SEGMENTS_PER_SORT, 4 * get_shuffle_partitions(texts)
    )
    while band_width > 1:
        oversized_buckets = stored(
            distinct.groupBy("bucket").count().filter(F.col("count") > max_bucket)
        )
        if oversized_buckets.isEmpty():
            break
        sortable_dfs.append(lookup_join(distinct, oversized_buckets, "bucket", "anti"))
        band_width = max(band_width // _SPLIT_FANOUT, 1)
        subsegments = _split_segments(
            lookup_join(distinct, oversized_buckets, "bucket", "semi"),
            length,
            band_width,
        )
        duplicates, distinct = _deduplicate_segments(stored(subsegments))
        range_dfs.append(duplicates)
    range_dfs.append(
        stored(
            _find_suffix_array_duplicates(
                reduce(DataFrame.unionByName, sortable_dfs, distinct), length, n_groups
            )
        )
    )
    return reduce(DataFrame.unionByName, range_dfs)


def _build_segments(texts: DataFrame, length: int, min_words: int | None) -> DataFrame:
    """Return one row per run of windows sharing an anchor, with its byte range, bucket and content digest.

    Periodic text produces one segment per period, so a segment that recurs nearby is emitted only once and its
    occurrences are merged into ranges flagged as `settled` (known duplicates).
    """

    def iter_segments(text: bytes) -> Iterator[tuple[int, ...]]:
        return chain(
            _iter_text_segments(text, length),
            _iter_passage_segments(text, length, min_words) if min_words else (),
        )

    def segment_block(block: list[bytes]) -> list[pa.Array]:
        segment_arrays = [
            np.fromiter(iter_segments(text), (np.uint64, len(_SEGMENT_FIELDS)))
            for text in block
        ]
        structs = pa.StructArray.from_arrays(
            list(np.concatenate(segment_arrays).view(np.int64).T), _SEGMENT_FIELDS
        )
        return [
            pa.ListArray.from_arrays(
                sizes_to_offsets([len(segments) for segments in segment_arrays]),
                structs,
            )
        ]

    fields_ddl = ", ".join(f"{name}: long" for name in _SEGMENT_FIELDS)
    segmented_df = map_texts(
        texts,
        lambda: segment_block,
        f"segments array<struct<{fields_ddl}>>",
        keep_text=False,
    )
    return segmented_df.select(*TEXT_KEY, F.inline("segments"))


def _iter_text_segments(text: bytes, length: int) -> Iterator[tuple[int, ...]]:
    # Longer anchors produce fewer chance matches; shorter anchors produce fewer segments.
    anchor_bytes = length // 3
    for base in range(0, len(text) - length + 1, _WINDOWS_PER_PASS):
        chunk = text[base : base + _WINDOWS_PER_PASS + length - 1]
        hashes = _sliding_reduce(
            np.frombuffer(chunk, np.uint8).astype(np.uint32), anchor_bytes, _hash_pair
        )
        indexed_hashes = hashes.astype(np.uint64) << 32 | np.arange(
            len(hashes), dtype=np.uint64
        )
        anchors = _sliding_reduce(
            indexed_hashes, length - anchor_bytes + 1, np.minimum
        ).astype(np.uint32)
        starts = [0, *(np.flatnonzero(anchors[1:] != anchors[:-1]) + 1).tolist()]
        first_seen, duplicates = {}, []
        for start, next_start, anchor in zip(
            starts, [*starts[1:], len(anchors)], anchors[starts].tolist()
        ):
            end = next_start + length - 1
            span, digest = (base + start, base + end), xxh3_64_intdigest(
                chunk[start:end]
            )
            if digest in first_seen:
                duplicates += [first_seen[digest], span]
            else:
                first_seen[digest] = span
                yield *span, base + anchor, xxh3_64_intdigest(
                    chunk[anchor : anchor + anchor_bytes]
                ), digest, False
        yield from ((*span, 0, 0, 0, True) for span in _union_ranges(duplicates))


def _iter_passage_segments(
    text: bytes, length: int, n_words: int
) -> Iterator[tuple[int, ...]]:
    """Yield a segment, bucketed by its digest, for each sequence of `n_words` words that is shorter than a window."""
    spans = _find_short_passages(text, length, n_words)
    for base in range(0, len(spans), _WINDOWS_PER_PASS):
        first_seen, duplicates = {}, []
        for start, end in spans[base : base + _WINDOWS_PER_PASS].tolist():
            # Use a different seed to keep passage buckets separate from anchor buckets.
            digest = xxh3_64_intdigest(text[start:end], seed=1)
            if digest in first_seen:
                duplicates += [first_seen[digest], (start, end)]
            else:
                first_seen[digest] = start, end
                yield start, end, start, digest, digest, False
        yield from ((*span, 0, 0, 0, True) for span in _union_ranges(duplicates))


def _find_short_passages(text: bytes, length: int, n_words: int) -> np.ndarray:
    """Return the (start, end) offsets of `n_words`-word sequences shorter than `length` bytes.

    Each sequence is considered both in full and trimmed at punctuation within its first and last words.
    """
    words = _find_byte_runs(text, _WORD_BYTE_MASK)
    first_words = words[: 1 - n_words]
    last_words = words[n_words - 1 :]
    is_candidate = last_words[:, 0] - first_words[:, 1] < length
    if not is_candidate.any():
        return words[:0]
    first_words = first_words[is_candidate]
    last_words = last_words[is_candidate]
    term_starts, term_ends = np.vstack(
        [(0, 0), _find_byte_runs(text, _TERM_BYTE_MASK), (len(text), len(text))]
    ).T
    starts = np.maximum(
        first_words[:, 0],
        term_starts[np.searchsorted(term_starts, first_words[:, 1]) - 1],
    )
    ends = np.minimum(
        last_words[:, 1],
        term_ends[np.searchsorted(term_ends, last_words[:, 0], "right")],
    )
    spans = np.unique(
        np.column_stack([first_words[:, 0], last_words[:, 1], starts, ends]).reshape(
            -1, 2
        ),
        axis=0,
    )
    return spans[spans[:, 1] - spans[:, 0] < length]


def _find_byte_runs(text: bytes, byte_mask: bytes) -> np.ndarray:
    """Return the (start, end) offsets of each run of bytes selected by `byte_mask`."""
    in_run = np.frombuffer(b"\0" + text.translate(byte_mask) + b"\0", bool)
    return np.flatnonzero(in_run[1:] != in_run[:-1]).reshape(-1, 2)


def _union_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            start, prev_end = merged.pop()
            end = max(end, prev_end)
        merged.append((start, end))
    return merged


def _sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of `width` values with `combine`, in O(log width) passes."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _hash_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return ((left << 9) + (left >> 15) + right) * np.uint32(0x9E3779B1)


def _deduplicate_segments(segments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the ranges of all duplicated segments, and one representative row per distinct segment."""
    dedup_keys = ["bucket", "digest"]
    first_values = [
        F.first(name).alias(name) for name in segments.columns if name not in dedup_keys
    ]
    distinct = stored(
        segments.groupBy(*dedup_keys).agg(F.count("*").alias("copies"), *first_values)
    )
    duplicates = skew_join(
        segments.select(*dedup_keys, *_RANGE_COLUMNS),
        distinct.filter("copies > 1").select(*dedup_keys),
        dedup_keys,
        "semi",
    )
    return duplicates.select(*_RANGE_COLUMNS), distinct.drop("digest", "copies")


def _with_segment_bytes(segments: DataFrame, texts: DataFrame) -> DataFrame:
    """Add a `data` column with each segment's bytes, reading each text once for all its segments."""

    def attach_bytes(data: Column) -> Column:
        return F.transform(
            "wanted",
            lambda segment: segment.withField(
                "data", _slice(data, segment.start, segment.end)
            ),
        )

    segments_by_text = segments.groupBy(*TEXT_KEY).agg(
        F.collect_list(F.struct("start", "end", "anchor", "bucket")).alias("wanted")
    )
    distinct_texts = join_by_text(texts, segments_by_text).dropDuplicates(TEXT_KEY)
    return distinct_texts.select(
        *TEXT_KEY, F.inline(bind(F.col("text").cast("binary"), attach_bytes))
    )


def _split_segments(segments: DataFrame, length: int, band_width: int) -> DataFrame:
    """Split segments into shorter ones and assign them to finer-grained buckets.

    Windows are grouped into bands by the distance from their start to the anchor, with `band_width` distances per
    band. The bytes shared by all windows in a band determine the new bucket, so identical windows stay together.
    """
    start = F.col("start")
    anchor = F.col("anchor")
    last_window = F.col("end") - length
    bands = F.sequence(
        F.floor((anchor - last_window) / band_width),
        F.floor((anchor - start) / band_width),
    )
    max_start = anchor - F.col("band") * band_width
    min_start = max_start - band_width + 1
    new_start = F.greatest(start, min_start)
    new_end = F.least(last_window, max_start) + length
    shared_bytes = _slice(F.col("data"), max_start - start, min_start + length - start)
    data = _slice(F.col("data"), new_start - start, new_end - start)
    return segments.withColumn("band", F.explode(bands)).select(
        *TEXT_KEY,
        new_start.alias("start"),
        new_end.alias("end"),
        "anchor",
        F.xxhash64("bucket", "band", shared_bytes).alias("bucket"),
        F.xxhash64(data).alias("digest"),
        data.alias("data"),
    )


def _find_suffix_array_duplicates(
    segments: DataFrame, length: int, n_groups: int
) -> DataFrame:
    """Partition buckets into `n_groups` groups, build a suffix array for each, and return the duplicate ranges."""

    def find_group_duplicates(group: pa.Table) -> pa.Table:
        offsets = group["start"].to_numpy()
        segment_ids, starts, ends = find_duplicate_windows(
            group["data"].to_pylist(), group["anchor"].to_numpy() - offsets, length
        )
        keys = group.select(TEXT_KEY).take(segment_ids).columns
        return pa.table(
            [*keys, offsets[segment_ids] + starts, offsets[segment_ids] + ends],
            names=_RANGE_COLUMNS,
        )

    groups = segments.withColumn("bucket", F.pmod("bucket", F.lit(n_groups))).groupBy(
        "bucket"
    )
    return groups.applyInArrow(
        find_group_duplicates, ", ".join(f"{name} long" for name in _RANGE_COLUMNS)
    )


def _merge_ranges(ranges: Column) -> Column:
    """Merge overlapping or adjacent ranges.

    Starts and ends are sorted independently, and a new range begins wherever a start exceeds the previous end.
    """

    def merge_sorted(pairs: Column) -> Column:
        first_pairs = F.filter(
            pairs, lambda pair, i: (i == 0) | (pair.start > F.get(pairs, i - 1).end)
        )
        last_pairs = F.filter(
            pairs,
            lambda pair, i: (i == F.size(pairs) - 1)
            | (F.get(pairs, i + 1).start > pair.end),
        )
        return F.zip_with(first_pairs.start, last_pairs.end, _span)

    return bind(
        F.zip_with(F.sort_array(ranges.start), F.sort_array(ranges.end), _span),
        merge_sorted,
    )


def _span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def _slice(data: Column, start: Column, end: Column) -> Column:
    return F.substring(data, (start + 1).cast("int"), (end - start).cast("int"))


def _filter_spans_by_word_count(spans: Column, data: Column, min_words: int) -> Column:
    """Keep the spans that contain at least `min_words` words."""

    def has_min_words(text: Column, span: Column) -> Column:
        words = F.split(
            _slice(text, span.start, span.end).cast("string"), r"\s+", min_words + 1
        )
        return F.size(F.array_remove(words, "")) >= min_words

    return bind(
        data, lambda text: F.filter(spans, lambda span: has_min_words(text, span))
    )


def _gaps(data: Column) -> Column:
    spans = F.col("spans")
    return F.zip_with(
        F.concat(F.array(F.lit(0)), spans.end),
        F.concat(spans.start, F.array(F.length(data))),
        _span,
    )


def _bytes_between_spans(data: Column) -> Column:
    return F.array_join(
        F.transform(
            _gaps(data), lambda gap: _slice(data, gap.start, gap.end).cast("string")
        ),
        "",
    )


def _text_between_spans(data: Column) -> Column:
    def find_char_boundary(offset: Column, step: int) -> Column:
        """Return the nearest UTF-8 character boundary in the direction of `step`. A character is at most four bytes."""
        candidates = [offset + step * distance for distance in range(4)]
        continuation_flags = [
            _slice(data, pos, pos + 1).between(F.lit(b"\x80"), F.lit(b"\xbf"))
            for pos in candidates
        ]
        return F.coalesce(
            *(
                F.when(~is_continuation, pos)
                for pos, is_continuation in zip(candidates, continuation_flags)
            )
        )

    parts = F.transform(
        _gaps(data),
        lambda gap: _slice(
            data, find_char_boundary(gap.start, 1), find_char_boundary(gap.end, -1)
        ),
    )
    return F.array_join(parts.cast("array<string>"), "")
