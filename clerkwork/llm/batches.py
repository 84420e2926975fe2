"""Executor-side helpers for processing Arrow batches."""

import ctypes
import sys
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MB = 1 << 20


def release_freed_memory() -> None:
    """Return freed memory to the OS. Python workers are reused across tasks, and their allocators retain it."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def chunk_ranges_by_weight(
    weights: np.ndarray, limit: int
) -> Iterator[tuple[int, int]]:
    """Return consecutive index ranges with a total weight of about ``limit`` each; the last item may overshoot it."""
    starts = find_run_starts((np.cumsum(weights, dtype=np.int64) - weights) // limit)
    return pairwise([*starts.tolist(), len(weights)])


def split_by_text_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Slice batches to about ``max_bytes`` of ``text`` to bound memory usage. Individual texts are never split."""
    for batch in batches:
        for start, stop in chunk_ranges_by_weight(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), max_bytes
        ):
            yield batch.slice(start, stop - start)


def iter_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Yield each group as an iterator of slices, so no group has to fit in memory. Input must be sorted by ``key``."""

    def iter_keyed_slices():
        for batch in batches:
            keys = batch[key].to_numpy()
            for start, stop in pairwise([*find_run_starts(keys).tolist(), len(keys)]):
                yield keys[start], batch.slice(start, stop - start)

    for _, group in groupby(iter_keyed_slices(), itemgetter(0)):
        yield map(itemgetter(1), group)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by ``key`` so that no group spans two batches. Intended for many small groups."""
    pending = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        if last_group_start:
            yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if sum(map(len, pending)):
        yield pa.concat_batches(pending)


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty strings."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from concatenated bytes and offsets; the inverse of ``flat_bytes``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase A-Z and split on ASCII whitespace, returning the words and the index of each word's source text."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten()
    non_empty = pc.greater(pc.binary_length(words), 0)
    return (
        words.filter(non_empty),
        pc.list_parent_indices(word_lists).filter(non_empty).to_numpy(),
    )


def is_in(values: np.ndarray, value_set: pa.Array) -> np.ndarray:
    return pc.is_in(pa.array(values), value_set=value_set).to_numpy(
        zero_copy_only=False
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    return np.flatnonzero(
        np.concatenate([np.ones(min(len(values), 1), bool), values[1:] != values[:-1]])
    )


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of all the ranges ``[start, start + size)``."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def local_connected_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted nodes of one block's edges and the smallest node in each one's connected component."""
    nodes = np.union1d(src, dst)
    src = np.searchsorted(nodes, src)
    dst = np.searchsorted(nodes, dst)
    root = np.arange(len(nodes))
    while (unmerged := src != dst).any():
        src, dst = src[unmerged], dst[unmerged]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root != root[root]).any():
            root = root[root]
        src, dst = root[src], root[dst]
    return nodes, nodes[root]
