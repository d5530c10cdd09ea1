"""Shared NumPy helpers for word tokenization, window hashing and minimizer selection, vectorized over a batch."""

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

SPACE_BYTE = ord(" ")
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class RaggedArray(NamedTuple):
    """Variable-length rows stored in one flat array. Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    def row(self, index: int) -> np.ndarray:
        """Return the values of one row."""
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index for each position in ``values``."""
        return np.searchsorted(self.offsets, positions, "right") - 1


class MinimizerSegments(NamedTuple):
    """Runs of consecutive windows that share a minimizer (``anchors``), with its occurrence count (``sightings``)."""

    rows: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray
    sightings: np.ndarray


def make_translation_table(
    separators: bytes = rb"[\x20\x09-\x0D]", lower_case: bool = False
) -> bytes:
    """Build a translation table that maps a regex class of ASCII separators to spaces and optionally lowercases A-Z."""
    table = bytes(range(256))
    return re.sub(separators, b" ", table.lower() if lower_case else table)


def flatten(column: pa.Array) -> RaggedArray:
    """Convert a string or binary column to a ragged array of bytes. Nulls become empty rows."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return RaggedArray(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and row offsets. Inverse of ``flatten``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


class TokenizedTexts:
    """Texts split into words, with each word's hash and its byte offsets (``starts``, ``ends``) in ``data``."""

    def __init__(self, texts: RaggedArray, table: bytes) -> None:
        self.data = texts.values.tobytes().translate(table) + b" " * 8
        is_word_byte = np.frombuffer(self.data, np.uint8)[:-7] != SPACE_BYTE
        is_boundary = changes(is_word_byte)
        is_boundary[texts.offsets] = True
        bounds = np.flatnonzero(is_boundary)
        word_indices = np.flatnonzero(is_word_byte[bounds])
        self.starts = bounds[word_indices]
        self.ends = bounds[word_indices + 1]
        self.hashes = RaggedArray(
            self._hash(), np.searchsorted(self.starts, texts.offsets)
        )

    def between(self, start: int, stop: int) -> list[bytes]:
        """Return the words with indices in ``[start, stop)``. They must belong to the same text."""
        return self.data[self.starts[start] : self.ends[stop - 1]].split()

    def _hash(self) -> np.ndarray:
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        lengths = self.ends - self.starts
        hashes = mix64(
            uint64_view[self.starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        indices, blocks = expand_counts((lengths[long_words] - 1) // 8)
        indices = long_words[indices]
        offsets = 8 * (blocks + 1)
        tails = (
            uint64_view[self.starts[indices] + offsets]
            & LOW_BYTE_MASKS[np.minimum(lengths[indices] - offsets, 8)]
        )
        np.add.at(hashes, indices, mix64(mix64(tails) + offsets.view(np.uint64)))
        return mix64(hashes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit values."""
    values = values + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), HASH_MULTIPLIERS, strict=True):
        values ^= values >> shift
        values *= multiplier
    return values ^ (values >> 31)


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all index pairs ``(i, j)`` with ``j < counts[i]`` as two arrays."""
    row_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        row_indices,
        np.arange(len(row_indices)) - (np.cumsum(counts) - counts)[row_indices],
    )


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first position and wherever any column differs from its previous value."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return changed


def sum_per_row(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each row. Empty rows sum to zero."""
    non_empty = np.diff(offsets) > 0
    totals = np.zeros(len(non_empty), values.dtype)
    totals[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return totals


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` values. The caller must discard windows that cross row boundaries."""
    for step in _doubling_steps(width):
        left = values[:-step] * HASH_MULTIPLIERS[0]
        left ^= left >> 29
        left += values[step:]
        values = left
    return values


def minimizer_segments(
    tokens: RaggedArray, window: int, reach: int
) -> MinimizerSegments:
    """Segment each row's windows by minimizer, the minimum of a window's ``reach`` hashed n-grams.

    A minimizer depends only on the window's contents, so identical windows always fall in segments with the same anchor
    (Roberts et al., "Reducing storage requirements for biological sequence comparison", 2004).
    """
    ngrams = window_hashes(tokens.values, window - reach + 1)
    minima = (ngrams << 32) | np.arange(len(ngrams), dtype=np.uint64)
    for step in _doubling_steps(reach):
        minima = np.minimum(minima[:-step], minima[step:])
    row_starts = tokens.offsets[:-1]
    row_stops = tokens.offsets[1:] - window + 1
    is_boundary = np.append(changes(minima), True)
    is_boundary[row_starts[row_starts < row_stops]] = is_boundary[
        row_stops[row_starts < row_stops]
    ] = True
    bounds = np.flatnonzero(is_boundary)
    rows = tokens.rows_at(bounds[:-1])
    valid = np.flatnonzero(bounds[:-1] < row_stops[rows])
    rows = rows[valid]
    windows = np.diff(bounds)[valid]
    starts = bounds[valid] - row_starts[rows]
    anchors = ngrams[minima[bounds[valid]] & LOW_BYTE_MASKS[4]].view(np.int64)
    # Periodic text repeats the same minimizer many times. Merge those runs, up to a bounded length.
    merged = np.append(
        np.flatnonzero(changes(rows, anchors, starts // (4 * window))), len(rows)
    )
    heads = merged[:-1]
    return MinimizerSegments(
        rows[heads],
        starts[heads],
        sum_per_row(windows, merged),
        anchors[heads],
        np.diff(merged),
    )


def _doubling_steps(width: int) -> list[int]:
    """Return the shifts that grow a window from size 1 to ``width``, at most doubling it at each step."""
    return [
        min(1 << level, width - (1 << level))
        for level in range((width - 1).bit_length())
    ]
