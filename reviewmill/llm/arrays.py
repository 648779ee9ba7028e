"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text is processed in slices of about this size, which keeps Python worker memory within about 250 MB.
SLICE_BYTES = 4 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, given the run lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_run_start)


def runs(sorted_values: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Yield ``(value, slice)`` for each run of equal values in a sorted integer array."""
    starts = run_starts(sorted_values).tolist()
    for start, stop in zip(starts, [*starts[1:], len(sorted_values)], strict=False):
        yield int(sorted_values[start]), slice(start, stop)


def sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


def hash_rows(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Compute a 64-bit hash per row of non-negative integer columns using the SplitMix64 finalizer."""
    state = np.full(np.shape(columns[0]), 0x9E3779B97F4A7C15, np.uint64)
    for column in columns:
        state += column.astype(np.uint64, copy=False)
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            state ^= state >> shift
            state *= factor
        state ^= state >> 31
    return state


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_python_list(strings: pa.Array) -> list:
    """Convert a string or binary array to a Python list. Several times faster than ``to_pylist``."""
    return strings.to_numpy(zero_copy_only=False).tolist()


def lists_to_bytes(ids: pa.ListArray) -> pa.BinaryArray:
    """Serialize each list of 32-bit integers as little-endian bytes."""
    offsets = pa.array(
        4 * lengths_to_offsets(ids.value_lengths().to_numpy()), pa.int32()
    )
    data = pa.py_buffer(ids.flatten().to_numpy().astype("<i4", copy=False))
    return pa.Array.from_buffers(
        pa.binary(), len(ids), [None, offsets.buffers()[1], data]
    )


def bytes_to_lists(packed: pa.Array) -> pa.ListArray:
    """Deserialize the output of ``lists_to_bytes`` into lists of 32-bit integers."""
    offsets = lengths_to_offsets(pc.binary_length(packed).to_numpy() // 4)
    data = pa.concat_arrays([packed]).buffers()[2]
    return to_list_array(offsets, np.frombuffer(data or b"", "<i4", offsets[-1]))


def take_rows(table: pa.Table, indices: np.ndarray) -> pa.RecordBatch:
    """Select one or more rows in the given order. Avoids ``Table.take``, which first concatenates all batches."""
    batches = table.to_batches()
    sort_order = np.argsort(indices)
    offsets = lengths_to_offsets([len(batch) for batch in batches])
    sorted_indices = indices[sort_order]
    batch_runs = runs(np.searchsorted(offsets, sorted_indices, side="right") - 1)
    selected = pa.concat_batches(
        [batches[i].take(sorted_indices[span] - offsets[i]) for i, span in batch_runs]
    )
    return selected.take(np.argsort(sort_order))


def release_freed_memory() -> None:
    """Release unused Arrow memory to the OS. Workers are reused and would otherwise stay near peak memory usage."""
    pa.default_memory_pool().release_unused()


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Combine batches of narrow rows until they reach ``min_rows``, to amortize high per-batch overhead."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += len(batch)
        if buffered_rows >= min_rows:
            yield pa.concat_batches(buffer)
            buffer, buffered_rows = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def iter_text_slices(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield contiguous row slices of similar size, at most ``target_bytes`` plus one text. Texts are never split."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)
    num_slices = offsets[-1] // target_bytes + 1
    return (
        row_slice
        for _, row_slice in runs(offsets[:-1] * num_slices // max(offsets[-1], 1))
    )
