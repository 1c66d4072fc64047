"""Ragged array conversion between Arrow and NumPy, and batching to bound task memory."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given consecutive run lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def binary_to_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and value offsets of a string or binary array that has no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array in which each element holds the bytes of one run of ``values``."""
    buffers = [
        (offsets * values.itemsize).astype(np.int32),
        np.ascontiguousarray(values),
    ]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    )


def from_binary_array(
    values: pa.Array, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary array into flat values and offsets; the inverse of ``to_binary_array``."""
    data, offsets = binary_to_bytes(values)
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def iter_slice_bounds(
    offsets: np.ndarray, size: int = SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    """Yield ``(start, stop)`` run indices for slices of about ``size`` elements. No run is split."""
    return pairwise(run_offsets(offsets[:-1] // size).tolist())


def iter_array_slices(values: pa.Array) -> Iterator[pa.Array]:
    """Split a string or binary array into slices of about 1 MiB."""
    return (
        values[start:stop]
        for start, stop in iter_slice_bounds(binary_to_bytes(values)[1])
    )


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about 1 MiB of the given column."""
    for batch in batches:
        for start, stop in iter_slice_bounds(binary_to_bytes(batch[column])[1]):
            yield batch[start:stop]


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches of complete groups with their offsets, from rows sorted by an integer key.

    This is much cheaper than a grouped map UDF when most groups have only a few rows. The caller
    must bound the group size.
    """
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        last_group_start = int(run_offsets(batch[key].to_numpy())[-2])
        if last_group_start or pending and pending[0][key][0] != batch[key][0]:
            combined = pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
            yield combined, run_offsets(combined[key].to_numpy())
        pending.append(batch[last_group_start:])
    if pending:
        yield (combined := pa.concat_batches(pending)), np.array([0, combined.num_rows])


def rebatch_by_group_and_size(
    batches: Iterable[pa.RecordBatch], key: str, column: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Like ``rebatch_by_group``, but with about 1 MiB of the given column per batch."""
    for batch, offsets in rebatch_by_group(batches, key):
        for start, stop in iter_slice_bounds(
            binary_to_bytes(batch[column])[1][offsets]
        ):
            yield batch[offsets[start] : offsets[stop]], offsets[
                start : stop + 1
            ] - offsets[start]
