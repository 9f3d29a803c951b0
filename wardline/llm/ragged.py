"""Helpers for ragged arrays, stored as flat values plus offsets: the start of each list, then the total length."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

SPANS_TYPE = "array<struct<start: int, end: int>>"


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list, given the list sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``start, ..., start + size - 1``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each list of integers."""
    return np.diff(sizes_to_offsets(values)[offsets])


def intervals_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` that is true inside any of the half-open intervals."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def find_runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the maximal runs of true values within each list."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a sequence of lists into chunks of at most ``limit`` elements, not counting each chunk's last list."""
    chunk_starts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // limit, prepend=-1)
    )
    return (slice(start, end) for start, end in pairwise([*chunk_starts, len(sizes)]))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(column: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flat values and offsets of an Arrow list array. Null lists are treated as empty."""
    return column.flatten(), sizes_to_offsets(
        column.value_lengths().fill_null(0).to_numpy()
    )


def to_spans(mask: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Convert each list's runs of true values to a ``SPANS_TYPE`` column of 0-based, end-exclusive spans."""
    starts, ends = find_runs(mask, offsets)
    list_starts = offsets[np.searchsorted(offsets, starts, "right") - 1]
    spans = to_struct(
        start=(starts - list_starts).astype(np.int32),
        end=(ends - list_starts).astype(np.int32),
    )
    return to_list_array(spans, np.searchsorted(starts, offsets))


def from_spans(column: pa.ListArray, offsets: np.ndarray) -> np.ndarray:
    """Convert a ``SPANS_TYPE`` column to a flat boolean mask. Spans may overlap."""
    spans, span_offsets = from_list_array(column)
    list_starts = np.repeat(offsets[:-1], np.diff(span_offsets))
    return intervals_to_mask(
        list_starts + spans.field("start").to_numpy(),
        list_starts + spans.field("end").to_numpy(),
        offsets[-1],
    )


def to_struct(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine named arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
