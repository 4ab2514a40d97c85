"""Find duplicate windows in a group of text segments using a suffix array built by bucket-pointer refinement.

See Schürmann and Stoye, "An incomplex algorithm for fast suffix array construction", 2007.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from duewatch.llm.hashing import LOW_BYTE_MASKS, sliding_uint64_view, sizes_to_offsets

GRAM_BYTES = 8

# Approximate number of suffixes per batch for bucket refinement and prefix comparison.
_SLICE = 16_384


def sort_suffixes(grams: np.ndarray, depth: int) -> np.ndarray:
    """Build the suffix array of a q-gram sequence, sorted on at least the first `depth` q-grams of each suffix.

    Suffixes are initially bucketed by their first q-gram, and each points to its bucket's position in the array.
    A bucket whose suffixes match up to some offset is refined by sorting them on the pointers at that offset.
    Pointers are updated in place, so each refinement also benefits later ones.
    """
    suffix_array = np.argsort(grams, kind="stable")
    pointers = np.full(len(grams) + depth, -1)
    unsorted = _split_buckets(
        suffix_array, pointers, np.arange(len(grams)), grams[suffix_array]
    )
    offset = 1
    while len(unsorted) and offset < depth:
        bucket_starts = np.unique(pointers[suffix_array[unsorted[::_SLICE]]])
        batches = np.split(unsorted, np.searchsorted(unsorted, bucket_starts[1:]))
        unsorted = np.concatenate(
            [
                _refine_buckets(suffix_array, pointers, positions, offset)
                for positions in batches
            ]
        )
        offset *= 2
    return suffix_array


def _refine_buckets(
    suffix_array: np.ndarray, pointers: np.ndarray, positions: np.ndarray, offset: int
) -> np.ndarray:
    """Sort each bucket's suffixes by the pointer `offset` q-grams ahead. `positions` must cover whole buckets."""
    suffixes = suffix_array[positions]
    keys = pointers[suffixes] * len(pointers) + pointers[suffixes + offset]
    order = np.argsort(keys, kind="stable")
    suffix_array[positions] = suffixes[order]
    return _split_buckets(suffix_array, pointers, positions, keys[order])


def _split_buckets(
    suffix_array: np.ndarray,
    pointers: np.ndarray,
    positions: np.ndarray,
    keys: np.ndarray,
) -> np.ndarray:
    """Create a bucket for each run of equal keys and return the positions whose bucket still has multiple suffixes."""
    is_boundary = np.concatenate(([True], keys[1:] != keys[:-1], [True]))
    pointers[suffix_array[positions]] = np.maximum.accumulate(
        np.where(is_boundary[:-1], positions, 0)
    )
    return positions[~(is_boundary[:-1] & is_boundary[1:])]


def find_duplicate_windows(
    segments: Sequence[bytes], anchors: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the byte ranges covered by duplicate windows of `length` bytes, as (segment index, start, end) arrays.

    Identical windows must start at the same distance before their segments' anchors. Segments are therefore padded
    to align every anchor to a q-gram boundary, and only aligned suffixes are sorted. Each window then consists of
    a body of whole q-grams, which is matched using the suffix array, plus a few leading and trailing bytes.
    """
    pads = -anchors % GRAM_BYTES
    sizes = np.array([len(segment) for segment in segments])
    padded = [
        bytes(pad) + segment + bytes(-(pad + len(segment)) % GRAM_BYTES)
        for pad, segment in zip(pads.tolist(), segments)
    ]
    boundaries = sizes_to_offsets([len(segment) for segment in padded])
    data = b"".join([*padded, bytes(GRAM_BYTES)])
    grams = np.frombuffer(data, ">u8")[:-1].astype(np.uint64)
    segment_starts = boundaries[:-1] + pads

    depth = (length - GRAM_BYTES + 1) // GRAM_BYTES
    suffixes = sort_suffixes(grams, depth)
    suffix_segment_ids = np.repeat(
        np.arange(len(padded)), np.diff(boundaries) // GRAM_BYTES
    )[suffixes]
    min_start = segment_starts[suffix_segment_ids]
    max_start = (segment_starts + sizes - length)[suffix_segment_ids]
    is_body = (suffixes * GRAM_BYTES >= min_start) & (
        suffixes * GRAM_BYTES < max_start + GRAM_BYTES
    )
    suffixes = suffixes[is_body]
    min_start = min_start[is_body]
    max_start = max_start[is_body]
    body_ranks = _rank_prefixes(grams, suffixes, depth)

    is_duplicate = np.zeros(len(data), bool)
    uint64_view = sliding_uint64_view(data)
    for head_bytes in range(GRAM_BYTES):
        starts = suffixes * GRAM_BYTES - head_bytes
        in_bounds = (starts >= min_start) & (starts <= max_start)
        starts, tail_start = starts[in_bounds], head_bytes + depth * GRAM_BYTES
        edge_keys = [
            uint64_view[starts + pos] & LOW_BYTE_MASKS[min(length - pos, 8)]
            for pos in (0, *range(tail_start, length, 8))
        ]
        is_duplicate[starts[_has_duplicate([*edge_keys, body_ranks[in_bounds]])]] = True

    run_bounds = np.flatnonzero(np.diff(is_duplicate, prepend=False))
    segment_ids = np.searchsorted(boundaries, run_bounds[::2], side="right") - 1
    return (
        segment_ids,
        run_bounds[::2] - segment_starts[segment_ids],
        run_bounds[1::2] - segment_starts[segment_ids] + length - 1,
    )


def _rank_prefixes(grams: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Assign dense ranks to sorted suffixes by their first `depth` q-grams."""
    prefixes = sliding_window_view(grams, depth)
    is_new_prefix = np.zeros(len(suffixes), bool)
    for start in range(1, len(suffixes), _SLICE):
        batch = prefixes[suffixes[start - 1 : start + _SLICE]]
        is_new_prefix[start : start + _SLICE] = (batch[1:] != batch[:-1]).any(axis=1)
    return is_new_prefix.cumsum()


def _has_duplicate(keys: Sequence[np.ndarray]) -> np.ndarray:
    """Return a boolean mask of the rows that match another row on all keys."""
    order = np.lexsort(keys)
    matches_previous = np.logical_and.reduce(
        [key[order[1:]] == key[order[:-1]] for key in keys]
    )
    is_duplicate = np.zeros(len(order), bool)
    is_duplicate[order[1:][matches_previous]] = is_duplicate[
        order[:-1][matches_previous]
    ] = True
    return is_duplicate
