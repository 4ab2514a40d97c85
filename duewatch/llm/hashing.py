"""Vectorized word splitting and hashing for blocks of texts."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# LOW_BYTE_MASKS[n] selects the first n bytes of a little-endian 64-bit integer.
LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)

WHITESPACE = b" \t\n\x0b\x0c\r"


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert the sizes of contiguous segments to their start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return a sliding-window view where element i is bytes i through i + 7 as a little-endian uint64."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


class Words:
    """The words in a block of texts, split on separator bytes and ASCII-lowercased.

    The words of text i span indices `offsets[i]` (inclusive) to `offsets[i + 1]` (exclusive).
    """

    def __init__(self, texts: Sequence[bytes], separators: bytes = WHITESPACE) -> None:
        translation_table = bytes.maketrans(separators, b" " * len(separators)).lower()
        self._data = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
        is_word_byte = np.frombuffer(self._data, np.uint8) != ord(" ")
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self._starts = boundaries[::2]
        self._lengths = boundaries[1::2] - boundaries[::2]
        self.offsets = np.searchsorted(
            self._starts, sizes_to_offsets([len(text) + 1 for text in texts])
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        hashes = mix64(self.stem_hashes(8) + self._lengths.astype(np.uint64))
        long_word_indices = np.flatnonzero(self._lengths > 8)
        chunk_counts = (self._lengths[long_word_indices] - 1) >> 3
        chunk_offsets = sizes_to_offsets(chunk_counts)[:-1]
        word_indices = np.repeat(long_word_indices, chunk_counts)
        byte_offsets = 8 * (
            np.arange(len(word_indices)) - np.repeat(chunk_offsets, chunk_counts) + 1
        )
        tail_chunks = self._load(
            self._starts[word_indices] + byte_offsets,
            self._lengths[word_indices] - byte_offsets,
        )
        hashes[long_word_indices] += np.add.reduceat(
            mix64(mix64(tail_chunks) + byte_offsets.astype(np.uint64)), chunk_offsets
        )
        return hashes

    def stem_hashes(self, prefix_length: int) -> np.ndarray:
        """Return a 64-bit hash of each word's first `prefix_length` bytes (at most 8)."""
        return mix64(self._load(self._starts, np.minimum(self._lengths, prefix_length)))

    def _load(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return (
            sliding_uint64_view(self._data)[starts]
            & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
