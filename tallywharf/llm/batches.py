"""Executor-side helpers for rebatching Arrow data and handling ragged arrays stored as flat values with offsets."""

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column: str, size: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches with about ``size`` bytes of text in ``column``. Oversized values are never split."""
    pending, remaining_bytes = [], size
    for batch in batches:
        # Add a fixed per-row overhead so that batches of empty strings are bounded too.
        row_sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy() + 16
        while len(row_sizes):
            cum_sizes = np.cumsum(row_sizes)
            num_rows = min(
                int(np.searchsorted(cum_sizes, remaining_bytes)) + 1, len(row_sizes)
            )
            pending.append(batch.slice(0, num_rows))
            batch = batch.slice(num_rows)
            row_sizes = row_sizes[num_rows:]
            remaining_bytes = remaining_bytes - cum_sizes[num_rows - 1]
            if remaining_bytes <= 0:
                yield pending[0] if len(pending) == 1 else pa.concat_batches(pending)
                pending, remaining_bytes = [], size
    if pending:
        yield pa.concat_batches(pending)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Regroup rows so that no key spans two batches. The input must be sorted by the integer column ``key``."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (pending and pending[0][key][0] != batch[key][0]):
            yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)


def columns(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Return the named columns as NumPy arrays. The columns must not contain nulls."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array without copying the bytes. This is the inverse of ``raw_bytes``."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def compress(values: np.ndarray) -> bytes:
    """Compress mostly small integers with zstd after splitting them into byte planes, least significant first."""
    planes = np.ascontiguousarray(values, "<i8").view(np.uint8).reshape(-1, 8).T
    return pa.compress(np.ascontiguousarray(planes).ravel(), "zstd", asbytes=True)


def decompress(compressed: pa.Buffer, size: int) -> np.ndarray:
    """Decompress the output of ``compress``, where ``size`` is the number of integers."""
    values = np.zeros((size, 8), np.uint8)
    for byte_index, plane in enumerate(
        np.frombuffer(pa.decompress(compressed, 8 * size, "zstd"), np.uint8).reshape(
            8, size
        )
    ):
        if plane.max(initial=0):
            values[:, byte_index] = plane
    return values.view("<i8").ravel()


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix(lists: pa.Array) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to start offsets, followed by the total size."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each flat value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def reduce_rows(
    values: np.ndarray, offsets: np.ndarray, ufunc: np.ufunc = np.add
) -> np.ndarray:
    """Reduce each row's values with ``ufunc``, returning zero for empty rows."""
    non_empty = offsets[:-1] < offsets[1:]
    reduced = ufunc.reduceat(values, offsets[:-1][non_empty])
    result = np.zeros((len(non_empty), *values.shape[1:]), reduced.dtype)
    result[non_empty] = reduced
    return result


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def run_positions(is_run_start: np.ndarray) -> np.ndarray:
    """Return each element's position within its run, given a mask of run starts."""
    index = np.arange(len(is_run_start))
    return index - np.maximum.accumulate(index * is_run_start)


def window_pairs(
    rows: np.ndarray, starts: np.ndarray, stops: np.ndarray, at_once: int = 1 << 17
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair each of ``rows`` with every index in its window, yielding chunks of about ``at_once`` pairs."""
    sizes = stops - starts
    chunk_starts = np.flatnonzero(run_starts(sizes_to_offsets(sizes)[:-1] // at_once))
    for begin, end in itertools.pairwise([*chunk_starts, len(rows)]):
        yield np.repeat(rows[begin:end], sizes[begin:end]), concat_ranges(
            starts[begin:end], sizes[begin:end]
        )
