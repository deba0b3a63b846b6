"""Rebatch Arrow data within a task, so that memory usage is independent of Spark's batch boundaries."""

import ctypes
import re
import sys
from collections.abc import Callable, Iterable, Iterator
from functools import wraps
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_WHITESPACE_PATTERN = re.compile(rb"\s")


def frees_memory(task: Callable[..., Iterator]) -> Callable[..., Iterator]:
    """Decorate a batch iterator function to release unused memory to the OS when it finishes.

    Spark reuses Python workers across tasks. Without this, an idle worker retains its peak allocation, leaving
    the executor short of memory in stages that fill the JVM heap.
    """

    @wraps(task)
    def wrapper(batches, **kwargs):
        yield from task(batches, **kwargs)
        pa.default_memory_pool().release_unused()
        if sys.platform == "linux" and hasattr(
            libc := ctypes.CDLL(None), "malloc_trim"
        ):
            libc.malloc_trim(0)

    return wrapper


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Slice batches so that the string or binary column holds at most `target_bytes` plus one row."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, end in pairwise(
            find_run_boundaries((np.cumsum(sizes) - sizes) // target_bytes)
        ):
            yield batch.slice(start, end - start)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, target_rows: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by a numeric key to at most `target_rows` plus one group, never splitting a group."""
    pending = []
    for batch in batches:
        for start in range(0, len(batch), target_rows):
            chunk = batch.slice(start, target_rows)
            last_group_start = find_run_boundaries(chunk[key].to_numpy())[-2]
            if last_group_start or (pending and pending[0][key][0] != chunk[key][0]):
                yield pa.concat_batches([*pending, chunk.slice(0, last_group_start)])
                pending = []
            pending.append(chunk.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)


def find_run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the array length."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array without nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_word_blocks(data: bytes, target_bytes: int = 1 << 16) -> Iterator[list[bytes]]:
    """Split on ASCII whitespace, yielding one list of words per block of about `target_bytes`."""
    start = 0
    while start < len(data):
        separator = _WHITESPACE_PATTERN.search(data, start + target_bytes)
        end = separator.start() if separator else len(data)
        if words := data[start:end].split():
            yield words
        start = end


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()
