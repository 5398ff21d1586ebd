"""Serialize many small records into one compressed binary value to reduce shuffle size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from clickloom.llm.keys import sort_keys
from clickloom.llm.tasks import Batches, run_bounds

Columns = Sequence[np.ndarray]

SLICE_KEYS = 1 << 15


def serialize_batch(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def deserialize_batch(data: bytes) -> pa.RecordBatch:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(data, options=options).read_next_batch()


def serialize_arrays(arrays: Columns) -> bytes:
    """Serialize arrays of any length, downcasting small counts to the narrowest dtype that fits."""
    list_arrays = [
        pa.ListArray.from_arrays(np.int32([0, len(array)]), _downcast(array))
        for array in arrays
    ]
    return serialize_batch(pa.record_batch(list_arrays, [""] * len(list_arrays)))


def deserialize_arrays(data: bytes) -> Columns:
    return [column.values.to_numpy() for column in deserialize_batch(data).columns]


def pack_sorted(columns: Columns) -> bytes:
    """Serialize columns, the first of which holds ascending 64-bit keys.

    Keys are delta-encoded and byte-transposed so that their zero high bytes compress well.
    """
    keys, *values = columns
    return serialize_arrays(
        [np.diff(keys, prepend=0).view(np.uint8).reshape(-1, 8).T.ravel(), *values]
    )


def unpack_sorted(data: bytes) -> Columns:
    delta_bytes, *values = deserialize_arrays(data)
    return [
        np.cumsum(np.stack(delta_bytes.reshape(8, -1), axis=1).view(np.int64)),
        *values,
    ]


def iter_rows(batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        for row in zip(*batch.columns):
            yield tuple(value.as_py() for value in row)


def narrowed(columns: Columns) -> Columns:
    """Downcast the count columns for storage or aggregation, leaving the keys unchanged."""
    keys, *values = columns
    return [keys, *map(_downcast, values)]


def joined(chunks: Iterable[Columns]) -> Columns:
    return [np.concatenate(column) for column in zip(*chunks)]


def group_sums(keys: np.ndarray, *values: np.ndarray) -> Columns:
    """Return a representative row index and the sums for each distinct key, in ascending order."""
    order, keys = sort_keys(keys)
    run_ends = run_bounds(keys)[1:] - 1
    return [
        order[run_ends],
        *(_run_sums(column.take(order), run_ends) for column in values),
    ]


def sum_by_key(chunks: Sequence[Columns]) -> Columns:
    """Group by the first column and sum the others, returning keys in ascending order."""
    keys, *values = joined(chunks)
    row_indices, *sums = group_sums(keys, *values)
    return [keys[row_indices], *sums]


def sum_by_key_in_slices(chunks: Iterable[Columns]) -> Iterator[Columns]:
    """Yield ``sum_by_key`` results in one or more slices to limit the 64-bit sums in memory."""
    keys, *values = joined(map(narrowed, chunks))
    order, keys = sort_keys(keys)
    bounds = run_bounds(keys)
    for start in range(0, max(len(bounds) - 1, 1), SLICE_KEYS):
        slice_bounds = bounds[start : start + SLICE_KEYS + 1]
        row_indices, run_ends = (
            order[slice_bounds[0] : slice_bounds[-1]],
            slice_bounds[1:] - slice_bounds[0] - 1,
        )
        yield [
            keys[slice_bounds[:-1]],
            *(_run_sums(column.take(row_indices), run_ends) for column in values),
        ]


def _run_sums(values: np.ndarray, run_ends: np.ndarray) -> np.ndarray:
    return np.diff(np.cumsum(values, dtype=np.int64).take(run_ends), prepend=0)


def _downcast(values: np.ndarray) -> np.ndarray:
    if values.dtype != np.int64:
        return values
    max_value = values.view(np.uint64).max(initial=0)
    return values.astype(np.min_scalar_type(max_value)) if max_value < 2**32 else values
