"""Vectorised executor-side helpers for ragged arrays and batch word tokenisation.

A ragged array is a flat array plus ``offsets``: row ``i`` is the slice from ``offsets[i]`` to ``offsets[i + 1]``.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Odd 64-bit multipliers. Each defines a separate hash function for word n-grams.
HASH_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges defined by ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode a ragged array as one binary value per row, so Spark can move it without per-element processing."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets, pa.py_buffer(values.tobytes())],
    )


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: type | str
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``to_binary`` into values and offsets."""
    column = _combine_chunks(column.cast(pa.large_binary()))
    _, offsets_buffer, data = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    return (
        np.frombuffer(data[offsets[0] : offsets[-1]], dtype),
        (offsets - offsets[0]) // np.dtype(dtype).itemsize,
    )


def to_narrow_binary(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Like ``to_binary``, but downcast to the smallest integer type that fits. Also return its byte width per row."""
    dtype = np.min_scalar_type(
        min(int(values.min(initial=0)), -1 - int(values.max(initial=0)))
    )
    return to_binary(values.astype(dtype), offsets), np.full(
        len(offsets) - 1, dtype.itemsize, np.int8
    )


def from_narrow_binary(column: pa.ChunkedArray, widths: pa.ChunkedArray) -> np.ndarray:
    """Decode the output of ``to_narrow_binary`` into 64-bit integers. Rows may have different byte widths."""
    row_widths = widths.to_numpy()
    sizes = pc.binary_length(column).to_numpy() // row_widths
    values = np.empty(sizes.sum(), np.int64)
    for width in np.unique(row_widths):
        has_width = row_widths == width
        values[np.repeat(has_width, sizes)], _ = from_binary(
            column.filter(has_width), f"i{width}"
        )
    return values


def release_free_memory() -> None:
    """Release unused memory held by this process's Arrow and NumPy allocators to the operating system."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


class EncodedWords:
    """Texts split on ASCII whitespace and dictionary-encoded as a ragged array of ``codes`` into a ``vocabulary``."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray) -> None:
        trimmed = pc.ascii_trim_whitespace(_combine_chunks(texts))
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = word_lists.flatten().dictionary_encode()
        self.vocabulary: pa.Array = encoded.dictionary.cast(pa.binary())
        self.codes: np.ndarray = encoded.indices.to_numpy()
        self.counts: np.ndarray = (
            pc.list_value_length(word_lists).fill_null(0).to_numpy().astype(np.int64)
        )
        self.bounds = sizes_to_offsets(self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        unique_words = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, unique_words), np.uint64)[
            self.codes
        ]

    def window_counts(self, window_size: int) -> np.ndarray:
        return np.maximum(self.counts - window_size + 1, 0)

    def window_hashes(
        self, window_size: int, counts: np.ndarray, hash_index: int = 0
    ) -> np.ndarray:
        """Hash the first ``counts`` sliding windows of each text, zero-padding any that extend past its end."""
        padded_offsets = self.bounds + window_size * np.arange(len(self.bounds))
        padded_hashes = np.zeros(padded_offsets[-1] + window_size, np.uint64)
        padded_hashes[ranges(padded_offsets[:-1], self.counts)] = self.hashes
        ngram_hashes = np.zeros(padded_offsets[-1], np.uint64)
        for step in range(window_size):
            ngram_hashes += padded_hashes[step : step + len(ngram_hashes)]
            ngram_hashes *= np.uint64(HASH_MULTIPLIERS[hash_index])
            ngram_hashes ^= ngram_hashes >> np.uint64(31)
        return ngram_hashes[ranges(padded_offsets[:-1], counts)]

    def joined(self, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
        """Decode each range of words into a space-separated string."""
        words = self.vocabulary.take(self.codes[ranges(starts, sizes)])
        word_lists = pa.ListArray.from_arrays(
            pa.array(sizes_to_offsets(sizes), pa.int32()), words
        )
        return pc.binary_join(word_lists, b" ").view(pa.string())


def _combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
